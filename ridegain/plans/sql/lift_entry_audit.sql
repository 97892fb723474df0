-- uses: checked_lift_entries, lift_lookup_upsert
SELECT entry.entry_id,
       day AS starting_week_date,
       CASE
           WHEN day IS NULL THEN 'bad_date'
           WHEN isodow(day) <> 1 THEN 'not_monday'
           WHEN NOT has_usable_lifts THEN 'bad_lift'
           WHEN entry.entry_id = kept.entry_id THEN 'current'
           WHEN entry.pre_existing_rider_lift IS NOT DISTINCT FROM kept.pre_existing_rider_lift
            AND entry.new_rider_pp_lift IS NOT DISTINCT FROM kept.new_rider_pp_lift THEN 'repeated'
           ELSE 'superseded'
       END AS verdict,
       (entry.week_num = weekofyear(day) AND entry.year_num = isoyear(day)) IS TRUE AS labels_match,
       entry.pre_existing_rider_lift IS NULL OR entry.new_rider_pp_lift IS NULL AS lift_missing
FROM checked_lift_entries AS entry
LEFT JOIN lift_lookup_upsert AS kept ON kept.starting_week_date = day
