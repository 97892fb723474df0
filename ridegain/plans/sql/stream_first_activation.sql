-- uses: valid_rides
SELECT DISTINCT ON (rider_id)
       rider_id, requested_at AS activated_at, ride_id AS first_ride_id,
       if(requested_at >= first_ride_finished_at + INTERVAL 24 HOURS, 'PP', 'NP') AS activation_type
FROM valid_rides
LEFT JOIN riders USING (rider_id)
WHERE is_business_ride AND ds >= '2021-05-01' AND rider_id IS NOT NULL AND requested_at IS NOT NULL
ORDER BY rider_id, requested_at, ride_id
