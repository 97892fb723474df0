-- uses: valid_rides
SELECT date_trunc('week', requested_utc)::DATE AS starting_week_date, ride_request_region,
       count(*) FILTER (is_business_ride) AS business_rides,
       count(*) FILTER (NOT is_business_ride) AS personal_rides,
       count(DISTINCT rider_id) AS active_riders
FROM valid_rides
WHERE requested_at IS NOT NULL AND is_business_ride IS NOT NULL
GROUP BY ALL
