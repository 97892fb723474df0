-- The region with most of each rider's business rides.
-- uses: described_rides
SELECT DISTINCT ON (rider_id) rider_id, ride_request_region AS home_region
FROM described_rides
WHERE is_business_ride AND ride_request_region IS NOT NULL
GROUP BY rider_id, ride_request_region
ORDER BY rider_id, count(*) DESC, ride_request_region
