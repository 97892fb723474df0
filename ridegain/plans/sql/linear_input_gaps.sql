-- The missing lifts and shares of the report by the linear model.
-- uses: segment_weeks, weekly_effects
SELECT starting_week_date, user_type, missing_input, num_rides
FROM (
    SELECT *, unnest([
        if(pre_existing_rider_lift IS NULL, 'pre_existing_rider_lift', NULL),
        if(new_rider_pp_lift IS NULL AND user_type = 'new-user-PP', 'new_rider_pp_lift', NULL),
        if(pp_share IS NULL AND user_type = 'new-user-PP', 'pp_share', NULL),
        if(np_share IS NULL AND user_type = 'new-user-NP', 'np_share', NULL)
    ]) AS missing_input
    FROM segment_weeks
    JOIN weekly_effects USING (starting_week_date)
)
WHERE missing_input IS NOT NULL
