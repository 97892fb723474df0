-- uses: pre_existing_incremental_rides, new_pp_decomposition, new_np_decomposition
WITH totals AS (
    SELECT earlier.*,
           pp.* EXCLUDE (starting_week_date, perc_addl_activations, pre_existing_rider_lift),
           np.* EXCLUDE (starting_week_date, perc_addl_activations, pre_existing_rider_lift),
           pre_existing_incr_rides + pp_incre_rides_from_counterfactual + pp_incre_rides_from_addl
               + np_incre_rides_from_counterfactual + np_incre_rides_from_addl AS total_incre_rides,
           num_rides_pre_existing + num_rides_new_pp + num_rides_new_np AS total_observed_rides
    FROM pre_existing_incremental_rides AS earlier
    JOIN new_pp_decomposition AS pp USING (starting_week_date)
    JOIN new_np_decomposition AS np USING (starting_week_date)
)
SELECT *,
       if(total_incre_rides IS NULL, NULL, sum(total_incre_rides) OVER so_far)::BIGINT AS cum_total_incre_rides,
       (sum(total_observed_rides) OVER so_far)::BIGINT AS cum_total_observed_rides,
       cum_total_observed_rides - cum_total_incre_rides AS cum_baseline_rides,
       cum_total_incre_rides / 713894 AS progress_t_target
FROM totals
WINDOW so_far AS (ORDER BY starting_week_date)
