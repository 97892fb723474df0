-- uses: described_rides
SELECT weekofyear(ds)::INT AS week_num, isoyear(ds)::INT AS year_num, starting_week_date,
       ((ds - DATE '2025-08-04') // 7)::INT AS post_reward_week_num, user_type, count(DISTINCT ride_id) AS num_rides
FROM described_rides
WHERE ds BETWEEN DATE '2025-08-04' AND DATE '2026-01-04'
  AND sub_user_type LIKE '%-managed'
  AND (user_type = 'pre-existing-user'
       OR (most_used_bp_activated_at AT TIME ZONE 'UTC') BETWEEN DATE '2025-08-04' AND DATE '2026-01-04')
GROUP BY ALL
