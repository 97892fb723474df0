-- uses: counted_rides, weekly_effects
SELECT ride_id, rider_id, user_type, starting_week_date,
       CASE user_type
           WHEN 'new-user-PP' THEN (1 - pp_share) * usual_fraction + pp_share * pp_fraction
           WHEN 'new-user-NP' THEN (1 - np_share) * usual_fraction + np_share
           ELSE usual_fraction
       END AS incremental_weight
FROM counted_rides
JOIN weekly_effects USING (starting_week_date)
