-- Each report week's lifts, the fractions of rides that they explain, and the linear model's excess shares.
-- uses: segment_weeks, lift_lookup_upsert, excess_activation_share
SELECT starting_week_date, pre_existing_rider_lift, new_rider_pp_lift,
       1 - 1 / (1 + pre_existing_rider_lift) AS usual_fraction,
       1 - 1 / (1 + new_rider_pp_lift) AS pp_fraction,
       pp.perc_addl_activations AS pp_share,
       np.perc_addl_activations AS np_share
FROM (SELECT DISTINCT starting_week_date FROM segment_weeks)
LEFT JOIN lift_lookup_upsert USING (starting_week_date)
LEFT JOIN excess_activation_share AS pp ON pp.week = starting_week_date AND pp.activation_type = 'PP'
LEFT JOIN excess_activation_share AS np ON np.week = starting_week_date AND np.activation_type = 'NP'
