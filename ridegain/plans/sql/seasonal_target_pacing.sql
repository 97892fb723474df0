-- uses: seasonal_share_export, incrementality_report_linear
SELECT starting_week_date,
       713894 * pct_of_total AS weekly_target,
       sum(weekly_target) OVER (ORDER BY starting_week_date) AS cum_target,
       cum_total_incre_rides,
       cum_total_incre_rides / nullif(cum_target, 0) AS pace,
       pace * 713894 AS projected_total
FROM (SELECT DATE '2025-08-04' + 7 * range::INT AS starting_week_date FROM range(52))
JOIN seasonal_share_export ON ride_week = weekofyear(starting_week_date)
LEFT JOIN incrementality_report_linear USING (starting_week_date)
