-- uses: rider_week_panel, home_regions
WITH totals AS (
    SELECT rider_id, arm, home_region,
           (sum(business_rides) FILTER (relative_week < 0))::BIGINT AS pre_rides,
           (sum(business_rides) FILTER (relative_week >= 0))::BIGINT AS post_rides
    FROM rider_week_panel
    LEFT JOIN home_regions USING (rider_id)
    GROUP BY ALL
), nearest AS (
    SELECT rider.*, abs(rider.pre_rides - control.pre_rides) AS distance, control.post_rides AS control_rides
    FROM totals AS rider
    LEFT JOIN (SELECT * FROM totals WHERE arm = 'organic') AS control USING (home_region)
    WHERE rider.arm = 'managed'
    QUALIFY rank() OVER (PARTITION BY rider.rider_id ORDER BY distance) = 1
)
SELECT rider_id, home_region, pre_rides, post_rides, distance, count(control_rides) AS control_count,
       avg(control_rides) AS control_post_rides, post_rides - avg(control_rides) AS effect
FROM nearest
GROUP BY rider_id, home_region, pre_rides, post_rides, distance
