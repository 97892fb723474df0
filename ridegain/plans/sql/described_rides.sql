-- The ride fact without its creation times, and with each ride's week.
-- uses: rider_ride_union, rider_segments, dominant_program, program_type_cleaning, program_first_activation
SELECT ride.*,
       (requested_at AT TIME ZONE 'UTC')::DATE AS ds,
       date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS starting_week_date,
       business_program_type_cleaned,
       dominant_program.* EXCLUDE (rider_id, count_rides),
       rider_segments.* EXCLUDE (rider_id),
       signup_at AS signed_up_at,
       own.first_activated_at AS bp_activated_at,
       most_used.first_activated_at AS most_used_bp_activated_at
FROM rider_ride_union AS ride
JOIN riders USING (rider_id)
JOIN rider_segments USING (rider_id)
JOIN dominant_program USING (rider_id)
JOIN program_type_cleaning AS pair
  ON pair.business_program_user_id IS NOT DISTINCT FROM ride.business_program_user_id
 AND pair.business_program_type IS NOT DISTINCT FROM ride.business_program_type
LEFT JOIN program_first_activation AS own ON own.business_program_user_id = ride.business_program_user_id
LEFT JOIN program_first_activation AS most_used
  ON most_used.business_program_user_id = most_used_business_program_user_id
