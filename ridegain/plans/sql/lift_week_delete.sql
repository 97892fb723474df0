SELECT DISTINCT * EXCLUDE (entry_id)
FROM lift_entries
WHERE (week_num = 1 AND year_num = 2026) IS NOT TRUE
