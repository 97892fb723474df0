-- uses: ride_incremental_weights
SELECT starting_week_date, user_type, count(*) AS num_rides, count(*) * incremental_weight AS incremental_rides
FROM ride_incremental_weights
GROUP BY starting_week_date, user_type, incremental_weight
