-- uses: valid_rides
SELECT ride_id, rider_id, requested_at, ride_request_region, is_business_ride, rider_payment_usd,
       requested_utc::DATE AS ride_date, ds::DATE AS load_date
FROM valid_rides
WHERE rider_id IS NOT NULL AND requested_at IS NOT NULL AND is_business_ride IS NOT NULL
