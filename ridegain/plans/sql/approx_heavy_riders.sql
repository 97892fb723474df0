-- uses: valid_rides
SELECT year(requested_utc)::INT AS ride_year, rider_id, count(*) AS estimated_rides,
       (sum(count(*)) OVER (PARTITION BY ride_year))::BIGINT AS total_rides
FROM valid_rides
WHERE rider_id IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ride_year, rider_id
QUALIFY 1000 * estimated_rides >= total_rides
