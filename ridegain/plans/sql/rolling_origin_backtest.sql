-- uses: regional_activation_series
WITH history AS (
    SELECT * FROM regional_activation_series WHERE week < DATE '2025-08-04'
), lines AS (
    SELECT home_region, activation_type, origin.week AS origin_week,
           if(count(DISTINCT seen.organic) = 1, 0, regr_slope(seen.managed, seen.organic)) AS slope,
           avg(seen.managed) - slope * avg(seen.organic) AS intercept
    FROM history AS origin
    JOIN history AS seen USING (home_region, activation_type)
    WHERE seen.week <= origin.week
    GROUP BY home_region, activation_type, origin.week
    HAVING count(*) >= 20
), errors AS (
    SELECT home_region, activation_type, ((week - origin_week) // 7)::INT AS horizon,
           managed - (intercept + slope * organic) AS error
    FROM lines
    JOIN history USING (home_region, activation_type)
)
SELECT home_region, activation_type, horizon, count(*) AS forecasts,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM errors
WHERE horizon BETWEEN 1 AND 4
GROUP BY ALL
