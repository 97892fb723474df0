-- uses: described_rides, segment_weeks
WITH classed AS (
    SELECT *, most_used_business_program_type_cleaned IS NOT DISTINCT FROM 'managed' AS is_current,
           CASE WHEN most_used_business_program_type IN ('autopay', 'manual expense')
                THEN EXISTS (
                    SELECT 1 FROM program_users JOIN orgs USING (org_id)
                    WHERE bp_user_id = most_used_business_program_user_id AND orgs.bp_rewards_eligible = 'Eligible'
                )
                ELSE most_used_business_program_type_cleaned IS NOT DISTINCT FROM 'managed' END AS is_earlier
    FROM described_rides
    WHERE user_type = 'pre-existing-user'
       OR (most_used_bp_activated_at AT TIME ZONE 'UTC') BETWEEN DATE '2025-08-04' AND starting_week_date + 6
)
SELECT user_type, starting_week_date,
       count(DISTINCT ride_id) FILTER (is_earlier) AS earlier_rides,
       count(DISTINCT ride_id) FILTER (is_current) AS current_rides,
       count(DISTINCT ride_id) FILTER (is_current AND NOT is_earlier) AS gained_rides,
       count(DISTINCT ride_id) FILTER (is_earlier AND NOT is_current) AS lost_rides,
       count(DISTINCT rider_id) FILTER (is_earlier <> is_current) AS moved_riders
FROM segment_weeks
LEFT JOIN classed USING (user_type, starting_week_date)
GROUP BY user_type, starting_week_date
