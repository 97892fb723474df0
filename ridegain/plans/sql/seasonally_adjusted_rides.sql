-- uses: valid_rides, seasonal_share_export
SELECT ride_request_region, date_trunc('week', requested_utc)::DATE AS starting_week_date, count(*) AS num_rides,
       52 * pct_of_total AS seasonal_index, num_rides / nullif(seasonal_index, 0) AS adjusted_rides
FROM valid_rides
JOIN seasonal_share_export ON ride_week = weekofyear(requested_utc)
WHERE is_business_ride AND requested_utc::DATE BETWEEN DATE '2024-12-30' AND DATE '2026-01-04'
GROUP BY ride_request_region, starting_week_date, pct_of_total
