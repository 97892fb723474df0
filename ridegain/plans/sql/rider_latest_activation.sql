-- uses: described_rides
SELECT DISTINCT ON (rider_id)
       rider_id, business_program_user_id, business_program_type_cleaned, bp_activated_at,
       if(bp_activated_at >= first_ride_finished_at + INTERVAL 24 HOURS, 'PP', 'NP') AS activation_type
FROM described_rides
JOIN riders USING (rider_id)
WHERE is_business_ride
ORDER BY rider_id, bp_activated_at DESC NULLS LAST, business_program_user_id NULLS LAST,
         business_program_type NULLS LAST
