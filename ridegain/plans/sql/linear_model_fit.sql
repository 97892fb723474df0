-- uses: activation_matrix
SELECT activation_type,
       if(count(DISTINCT organic) = 1, 0, regr_slope(managed, organic)) AS slope,
       if(count(DISTINCT organic) = 1, avg(managed), regr_intercept(managed, organic)) AS intercept,
       count(*) AS train_weeks,
       max(week) AS last_train_week
FROM activation_matrix
WHERE week <= DATE '2025-08-04'
GROUP BY activation_type
