-- uses: segment_weeks, weekly_effects
SELECT starting_week_date, num_rides AS num_rides_new_pp, cum_rides AS cum_rides_new_pp,
       pp_share AS perc_addl_activations, pre_existing_rider_lift, new_rider_pp_lift,
       round_even(num_rides * (1 - pp_share), 0)::BIGINT AS pp_counterfactual_rides,
       num_rides - pp_counterfactual_rides AS pp_addl_rides,
       round_even(usual_fraction * pp_counterfactual_rides, 0)::BIGINT AS pp_incre_rides_from_counterfactual,
       round_even(pp_fraction * pp_addl_rides, 0)::BIGINT AS pp_incre_rides_from_addl
FROM segment_weeks
JOIN weekly_effects USING (starting_week_date)
WHERE user_type = 'new-user-PP'
