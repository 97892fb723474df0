-- uses: segment_ledger_upsert
SELECT DISTINCT week_starting_date, weekofyear(week_starting_date)::INT AS week_num,
       isoyear(week_starting_date)::INT AS year_num, user_type, appended AS num_rides
FROM (SELECT *, unnest([first_num_rides, num_rides]) AS appended FROM segment_ledger_upsert)
WHERE appended > 0 AND user_type <> 'new-user-NP'
