-- uses: checked_lift_entries
SELECT DISTINCT ON (day)
       day AS starting_week_date, weekofyear(day)::INT AS week_num, isoyear(day)::INT AS year_num,
       pre_existing_rider_lift, new_rider_pp_lift, entry_id
FROM checked_lift_entries
WHERE isodow(day) = 1 AND has_usable_lifts
ORDER BY day, entry_id DESC
