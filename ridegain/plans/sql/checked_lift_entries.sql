-- Each lift entry with its date, if that is written exactly, and whether both lifts are usable.
SELECT *,
       CASE WHEN strftime(try_cast(starting_week_date AS DATE), '%Y-%m-%d') = starting_week_date
            THEN try_cast(starting_week_date AS DATE) END AS day,
       coalesce(isfinite(pre_existing_rider_lift) AND pre_existing_rider_lift > -1, true)
           AND coalesce(isfinite(new_rider_pp_lift) AND new_rider_pp_lift > -1, true) AS has_usable_lifts
FROM lift_entries
