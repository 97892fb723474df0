-- uses: counted_rides
SELECT starting_week_date AS week_starting_date, user_type,
       count(DISTINCT ride_id) AS num_rides,
       nullif(count(DISTINCT ride_id) FILTER (rides.ds::DATE <= starting_week_date + 6), 0) AS first_num_rides,
       first_num_rides IS DISTINCT FROM num_rides AS restated
FROM counted_rides
JOIN rides USING (ride_id)
GROUP BY starting_week_date, user_type
