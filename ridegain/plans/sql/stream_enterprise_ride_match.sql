-- uses: matched_business_rides
SELECT DISTINCT ride_id, org_id, rider_id, ride.requested_at
FROM matched_business_rides AS ride
JOIN enterprise_rides AS record USING (ride_id)
WHERE record.ds >= '2025-01-01'
