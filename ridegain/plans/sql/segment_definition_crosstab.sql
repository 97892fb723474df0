-- uses: described_rides, rider_latest_activation
SELECT *, rider_count / sum(rider_count) OVER (PARTITION BY is_managed, user_type) AS rider_share
FROM (
    SELECT (most_used_business_program_type_cleaned = 'managed') IS TRUE AS is_managed, user_type, activation_type,
           count(DISTINCT rider_id) AS rider_count, count(*) AS num_rides
    FROM described_rides
    JOIN rider_latest_activation USING (rider_id)
    GROUP BY ALL
)
