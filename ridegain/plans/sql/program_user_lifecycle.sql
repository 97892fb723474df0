SELECT program_user_id, min(occurred_at) AS created_at, max(occurred_at) AS last_changed_at,
       count(DISTINCT event_id) AS event_count
FROM program_user_events
WHERE ds >= '2017-01-01' AND program_user_id IS NOT NULL
GROUP BY program_user_id
