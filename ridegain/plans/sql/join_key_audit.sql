WITH left_side (left_table, right_table, key) AS (
    SELECT 'rides', unnest(['enterprise_rides', 'program_rides', 'ride_financials']), ride_id FROM rides
    UNION ALL SELECT 'rides', 'riders', rider_id FROM rides
    UNION ALL SELECT 'enterprise_rides', unnest(['orgs', 'org_segments']), org_id FROM enterprise_rides
    UNION ALL SELECT 'program_rides', 'program_users', business_program_user_id FROM program_rides
), right_side (right_table, key) AS (
    SELECT 'enterprise_rides', ride_id FROM enterprise_rides
    UNION ALL SELECT 'program_rides', ride_id FROM program_rides
    UNION ALL SELECT 'ride_financials', ride_id FROM ride_financials
    UNION ALL SELECT 'riders', rider_id FROM riders
    UNION ALL SELECT 'orgs', org_id FROM orgs
    UNION ALL SELECT 'org_segments', org_id FROM org_segments
    UNION ALL SELECT 'program_users', bp_user_id FROM program_users
), links (left_table, right_table) AS (
    SELECT 'rides', unnest(['enterprise_rides', 'program_rides', 'ride_financials', 'riders'])
    UNION ALL SELECT 'enterprise_rides', unnest(['orgs', 'org_segments'])
    UNION ALL SELECT 'program_rides', 'program_users'
), matched AS (
    SELECT *, (SELECT count(*) FROM right_side WHERE right_table = own.right_table AND key = own.key) AS partners
    FROM left_side AS own
)
SELECT left_table, right_table, count(partners) AS left_rows,
       count(partners) FILTER (key IS NULL) AS null_key_rows,
       count(key) FILTER (partners = 0) AS unmatched_rows,
       count(*) FILTER (partners > 1) AS multiplied_rows,
       coalesce(sum(if(partners = 0, 1, partners)), 0)::BIGINT AS joined_rows,
       coalesce(max(partners), 0) AS max_matches
FROM links
LEFT JOIN matched USING (left_table, right_table)
GROUP BY left_table, right_table
