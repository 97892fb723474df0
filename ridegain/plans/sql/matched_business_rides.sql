-- Valid business rides since the cutoff that the enterprise log also has.
-- uses: valid_rides
SELECT *
FROM valid_rides
WHERE is_business_ride AND ds >= '2025-01-01'
  AND ride_id IN (SELECT ride_id FROM enterprise_rides WHERE ds >= '2025-01-01')
