-- uses: described_rides
SELECT starting_week_date, from_type, to_type, count(*) AS switch_count, count(DISTINCT rider_id) AS rider_count
FROM (
    SELECT rider_id, starting_week_date, business_program_type_cleaned AS to_type,
           lag(to_type) OVER (PARTITION BY rider_id ORDER BY requested_at, ride_id) AS from_type
    FROM described_rides
    WHERE is_business_ride AND requested_at IS NOT NULL AND to_type IS NOT NULL
)
WHERE from_type <> to_type
GROUP BY ALL
