-- uses: rider_week_panel
WITH deviations AS (
    SELECT *,
           business_rides - avg(business_rides) FILTER (relative_week < 0) OVER (PARTITION BY rider_id) AS deviation,
           if(arm = 'managed', deviation, NULL) AS managed, if(arm = 'organic', deviation, NULL) AS organic
    FROM rider_week_panel
)
SELECT relative_week,
       avg(business_rides) FILTER (arm = 'managed') AS managed_mean,
       avg(business_rides) FILTER (arm = 'organic') AS organic_mean,
       avg(managed) - avg(organic) AS effect,
       sqrt(var_samp(managed) / count(managed) + var_samp(organic) / count(organic)) AS std_error
FROM deviations
GROUP BY relative_week
