-- uses: segment_weeks, weekly_effects
SELECT starting_week_date, num_rides AS num_rides_new_np, cum_rides AS cum_rides_new_np,
       np_share AS perc_addl_activations, pre_existing_rider_lift,
       round_even(num_rides * (1 - np_share), 0)::BIGINT AS np_counterfactual_rides,
       num_rides - np_counterfactual_rides AS np_addl_rides,
       round_even(usual_fraction * np_counterfactual_rides, 0)::BIGINT AS np_incre_rides_from_counterfactual,
       np_addl_rides AS np_incre_rides_from_addl
FROM segment_weeks
JOIN weekly_effects USING (starting_week_date)
WHERE user_type = 'new-user-NP'
