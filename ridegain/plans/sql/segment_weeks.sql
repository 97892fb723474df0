-- The counted rides of each segment in every week of the report.
-- uses: counted_rides
SELECT user_type, starting_week_date, starting_week_date + 6 AS week_end,
       weekofyear(starting_week_date)::INT AS week_num, isoyear(starting_week_date)::INT AS year_num,
       ((starting_week_date - DATE '2025-08-04') // 7)::INT AS post_reward_week_num,
       count(DISTINCT ride_id) AS num_rides,
       (sum(num_rides) OVER (PARTITION BY user_type ORDER BY starting_week_date))::BIGINT AS cum_rides
FROM (
    SELECT user_type,
           unnest(generate_series(DATE '2025-08-04', DATE '2025-12-29', INTERVAL 7 DAYS))::DATE AS starting_week_date
    FROM (VALUES ('pre-existing-user'), ('new-user-PP'), ('new-user-NP')) AS segments (user_type)
)
LEFT JOIN counted_rides USING (user_type, starting_week_date)
GROUP BY user_type, starting_week_date
