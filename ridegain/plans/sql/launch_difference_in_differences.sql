-- uses: rider_week_panel
WITH outcomes AS (
    SELECT rider_id, arm, relative_week, unnest(['business', 'personal', 'total']) AS outcome,
           unnest([business_rides, personal_rides, business_rides + personal_rides]) AS taken
    FROM rider_week_panel
), changes AS (
    SELECT outcome, avg(taken) FILTER (relative_week >= 0) - avg(taken) FILTER (relative_week < 0) AS change,
           if(arm = 'managed', change, NULL) AS managed, if(arm = 'organic', change, NULL) AS organic
    FROM outcomes
    GROUP BY outcome, rider_id, arm
)
SELECT outcome, count(managed) AS managed_riders, count(organic) AS organic_riders,
       avg(managed) AS managed_change, avg(organic) AS organic_change, avg(managed) - avg(organic) AS effect,
       sqrt(var_samp(managed) / count(managed) + var_samp(organic) / count(organic)) AS std_error
FROM (SELECT unnest(['business', 'personal', 'total']) AS outcome)
LEFT JOIN changes USING (outcome)
GROUP BY outcome
