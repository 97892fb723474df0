SELECT *, count(*) OVER (PARTITION BY starting_week_date) AS versions
FROM (SELECT DISTINCT * EXCLUDE (entry_id) FROM lift_entries)
