-- uses: pre_existing_weekly_rides, lift_lookup_upsert
SELECT weekly.*,
       pre_existing_rider_lift,
       round_even((1 - 1 / (1 + pre_existing_rider_lift)) * num_rides_pre_existing, 0)::BIGINT
           AS pre_existing_incr_rides
FROM pre_existing_weekly_rides AS weekly
LEFT JOIN lift_lookup_upsert USING (starting_week_date)
