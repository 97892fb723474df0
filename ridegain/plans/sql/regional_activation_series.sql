-- uses: rider_latest_activation, home_regions
WITH activated AS (
    SELECT home_region, activation_type, business_program_type_cleaned AS kind,
           date_trunc('week', bp_activated_at AT TIME ZONE 'UTC')::DATE AS week
    FROM rider_latest_activation
    JOIN home_regions USING (rider_id)
    WHERE kind IN ('managed', 'organic') AND bp_activated_at < TIMESTAMPTZ '2026-01-05 00:00:00+00'
), weeks AS (
    SELECT home_region, activation_type,
           unnest(generate_series(min(week), DATE '2025-12-29', INTERVAL 7 DAYS))::DATE AS week
    FROM activated
    GROUP BY home_region, activation_type
)
SELECT home_region, activation_type, week,
       count(*) FILTER (kind = 'managed') AS managed, count(*) FILTER (kind = 'organic') AS organic
FROM weeks
LEFT JOIN activated USING (home_region, activation_type, week)
GROUP BY ALL
