-- uses: segment_weeks
SELECT user_type, starting_week_date AS report_start, week_end AS report_end, num_rides
FROM segment_weeks
WHERE starting_week_date = DATE '2025-12-29'
