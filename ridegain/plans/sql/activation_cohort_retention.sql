-- uses: valid_rides
WITH history AS (
    SELECT rider_id, ride_id, date_trunc('week', requested_utc)::DATE AS week,
           min(week) OVER (PARTITION BY rider_id) AS cohort_week
    FROM valid_rides
    WHERE is_business_ride AND rider_id IS NOT NULL AND ds >= '2021-05-01' AND requested_utc < DATE '2026-01-05'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT rider_id) AS cohort_riders,
           unnest(generate_series(cohort_week, DATE '2025-12-29', INTERVAL 7 DAYS))::DATE AS week
    FROM history
    GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_riders,
       count(DISTINCT rider_id) AS active_riders, count(ride_id) AS num_rides,
       active_riders / cohort_riders AS retention
FROM cohorts
LEFT JOIN history USING (cohort_week, week)
GROUP BY cohort_week, week, cohort_riders
