SELECT DISTINCT ON (program_user_id)
       program_user_id, min(occurred_at) OVER (PARTITION BY program_user_id) AS created_at,
       occurred_at AS last_changed_at, event_id AS last_event_id, event_type AS last_event_type,
       changed_fields AS last_changed_fields
FROM program_user_events
WHERE ds >= '2017-01-01' AND program_user_id IS NOT NULL AND occurred_at IS NOT NULL
ORDER BY program_user_id, occurred_at DESC, event_id DESC
