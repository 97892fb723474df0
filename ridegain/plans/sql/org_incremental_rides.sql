-- uses: ride_incremental_weights, dominant_program, program_first_activation
SELECT org_id, sales_segment, count(DISTINCT rider_id) AS rider_count, count(DISTINCT ride_id) AS observed_rides,
       round(coalesce(fsum(incremental_weight), 0), 6) AS incremental_rides,
       (rank() OVER (PARTITION BY sales_segment ORDER BY incremental_rides DESC))::INT AS segment_rank
FROM ride_incremental_weights
JOIN dominant_program USING (rider_id)
LEFT JOIN program_first_activation ON business_program_user_id = most_used_business_program_user_id
LEFT JOIN (SELECT org_id, min(sales_segment) AS sales_segment FROM org_segments GROUP BY org_id) USING (org_id)
GROUP BY org_id, sales_segment
