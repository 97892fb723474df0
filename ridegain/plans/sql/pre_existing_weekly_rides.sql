-- uses: segment_weeks
SELECT week_num, year_num, starting_week_date, post_reward_week_num,
       num_rides AS num_rides_pre_existing, cum_rides AS cum_rides_pre_existing
FROM segment_weeks
WHERE user_type = 'pre-existing-user' AND num_rides > 0
