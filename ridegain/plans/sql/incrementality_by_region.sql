-- uses: regional_activation_series, counted_rides, home_regions, weekly_effects
WITH lines AS (
    SELECT home_region, activation_type,
           if(count(DISTINCT organic) = 1, 0, regr_slope(managed, organic)) AS slope,
           avg(managed) - slope * avg(organic) AS intercept
    FROM regional_activation_series
    WHERE week <= DATE '2025-08-04'
    GROUP BY home_region, activation_type
), shares AS (
    SELECT home_region, 'new-user-' || activation_type AS user_type, week AS starting_week_date,
           greatest(managed - round_even(round(intercept + slope * organic, 9), 0), 0) / nullif(managed, 0) AS share
    FROM regional_activation_series
    JOIN lines USING (home_region, activation_type)
), counts AS (
    SELECT home_region, user_type, starting_week_date, count(*) AS num_rides
    FROM counted_rides
    JOIN home_regions USING (rider_id)
    GROUP BY ALL
)
SELECT counts.*,
       share AS perc_addl_activations,
       num_rides * CASE user_type
           WHEN 'new-user-PP' THEN (1 - share) * usual_fraction + share * pp_fraction
           WHEN 'new-user-NP' THEN (1 - share) * usual_fraction + share
           ELSE usual_fraction
       END AS incremental_rides
FROM counts
JOIN weekly_effects USING (starting_week_date)
LEFT JOIN shares USING (home_region, user_type, starting_week_date)
