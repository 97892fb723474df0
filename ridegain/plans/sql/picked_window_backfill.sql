-- uses: described_rides
SELECT user_type, starting_week_date AS week_starting_date, days_covered, count(DISTINCT ride_id) AS num_rides,
       (sum(num_rides) OVER (PARTITION BY user_type))::BIGINT AS window_rides
FROM (
    SELECT *, unnest(['pre-existing-user', 'new-user-PP', 'new-user-NP']) AS user_type
    FROM (VALUES (DATE '2025-08-25', 7), (DATE '2025-09-01', 1)) AS weeks (starting_week_date, days_covered)
)
LEFT JOIN (
    SELECT *
    FROM described_rides
    WHERE ds BETWEEN DATE '2025-08-25' AND DATE '2025-09-01'
      AND most_used_business_program_type_cleaned = 'managed'
      AND (user_type = 'pre-existing-user'
           OR (most_used_bp_activated_at AT TIME ZONE 'UTC') BETWEEN DATE '2025-08-04' AND DATE '2025-09-01')
) USING (user_type, starting_week_date)
GROUP BY user_type, starting_week_date, days_covered
