-- uses: valid_rides, eligible_riders
SELECT rider_id,
       min(requested_at) FILTER (is_business_ride AND ds >= '2021-05-01') AS user_first_bp_activated_at
FROM eligible_riders
JOIN valid_rides USING (rider_id)
GROUP BY rider_id
