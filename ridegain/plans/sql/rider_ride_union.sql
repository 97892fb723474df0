-- uses: valid_rides, matched_business_rides, eligible_riders, ride_program_tags
SELECT rider_id, ride_id, requested_at, ride_request_region, is_business_ride, tags.* EXCLUDE (ride_id)
FROM valid_rides
LEFT JOIN ride_program_tags AS tags USING (ride_id)
WHERE ride_id IN (SELECT ride_id FROM matched_business_rides)
   OR (NOT is_business_ride AND ds >= '2025-01-01' AND rider_id IN (SELECT rider_id FROM eligible_riders))
