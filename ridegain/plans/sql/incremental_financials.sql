-- uses: ride_incremental_weights, ride_financial_totals
SELECT starting_week_date, user_type, count(*) AS observed_rides, count(*) - count(line_count) AS unbooked_rides,
       sum(incremental_weight * bookings) AS incremental_bookings,
       sum(incremental_weight * net_revenue) AS incremental_net_revenue,
       sum(incremental_weight * post_marketing_margin) AS incremental_margin
FROM ride_incremental_weights
LEFT JOIN ride_financial_totals USING (ride_id)
GROUP BY ALL
