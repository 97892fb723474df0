WITH loads (table_name, ds, happened_at) AS (
    SELECT 'rides', ds, requested_at FROM rides
    UNION ALL SELECT 'enterprise_rides', ds, requested_at FROM enterprise_rides
    UNION ALL SELECT 'program_user_events', ds, occurred_at FROM program_user_events
)
SELECT table_name, (ds::DATE - (happened_at AT TIME ZONE 'UTC')::DATE)::INT AS delay_days, count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_days)
           / sum(row_count) OVER (PARTITION BY table_name) AS loaded_share
FROM loads
WHERE happened_at IS NOT NULL
GROUP BY table_name, delay_days
