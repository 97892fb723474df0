-- uses: matched_business_rides
SELECT rider_id, count(DISTINCT ride_id) AS business_rides
FROM matched_business_rides
WHERE rider_id IS NOT NULL
GROUP BY rider_id
