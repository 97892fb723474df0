-- uses: rider_segments, described_rides
SELECT rider_id, starting_week_date, arm, ((starting_week_date - DATE '2025-08-04') // 7)::INT AS relative_week,
       count(*) FILTER (is_business_ride) AS business_rides,
       count(*) FILTER (NOT is_business_ride) AS personal_rides
FROM (
    SELECT rider_id, most_used_business_program_type_cleaned AS arm,
           unnest(generate_series(DATE '2025-03-03', DATE '2025-12-29', INTERVAL 7 DAYS))::DATE AS starting_week_date
    FROM rider_segments
    WHERE arm IN ('managed', 'organic') AND user_first_bp_activated_at < TIMESTAMPTZ '2025-03-03 00:00:00+00'
)
LEFT JOIN described_rides USING (rider_id, starting_week_date)
GROUP BY rider_id, starting_week_date, arm
