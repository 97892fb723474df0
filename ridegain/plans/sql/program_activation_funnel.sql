-- uses: program_user_lifecycle, program_first_activation
SELECT date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS created_week,
       count(*) AS created_users,
       count(first_activated_at) AS activated_users,
       count(*) FILTER (first_activated_at < created_at) AS activated_early,
       count(*) FILTER (first_activated_at BETWEEN created_at AND created_at + INTERVAL 168 HOURS) AS activated_7d,
       count(*) FILTER (first_activated_at BETWEEN created_at AND created_at + INTERVAL 672 HOURS) AS activated_28d,
       activated_users / created_users AS activation_rate
FROM program_user_lifecycle
LEFT JOIN program_first_activation ON business_program_user_id = program_user_id
WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY created_week
