-- uses: activation_matrix
SELECT activation_type, week, managed, organic,
       if(len(series) > 1, series[greatest(step - 1, 1)], NULL) AS organic_lag1,
       if(len(series) > 2, series[greatest(step - 2, 1)], NULL) AS organic_lag2,
       if(week < DATE '2025-08-04', 'pre', 'post') AS phase
FROM (SELECT *, row_number() OVER (PARTITION BY activation_type ORDER BY week) AS step FROM activation_matrix)
JOIN (SELECT activation_type, list(organic ORDER BY week) AS series FROM activation_matrix GROUP BY ALL)
USING (activation_type)
