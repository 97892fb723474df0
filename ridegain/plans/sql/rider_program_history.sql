-- uses: described_rides
WITH taken AS (
    SELECT rider_id, ds, business_program_user_id AS program_user, business_program_type AS raw_type,
           business_program_type_cleaned AS cleaned_type, count(*) AS ride_count
    FROM described_rides
    WHERE is_business_ride AND ds IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT rider_id, ride_day, day_rides, program_user, raw_type, cleaned_type
    FROM (SELECT rider_id, ds AS ride_day, sum(ride_count) AS day_rides FROM taken GROUP BY ALL)
    JOIN taken USING (rider_id)
    WHERE ds <= ride_day
    GROUP BY rider_id, ride_day, day_rides, program_user, raw_type, cleaned_type
    QUALIFY row_number() OVER (
        PARTITION BY rider_id, ride_day ORDER BY sum(ride_count) DESC, program_user NULLS LAST, raw_type NULLS LAST
    ) = 1
), spans AS (
    SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY ride_day)
              - row_number() OVER (PARTITION BY rider_id, program_user, raw_type ORDER BY ride_day) AS span
    FROM leaders
)
SELECT rider_id, min(ride_day) AS valid_from,
       lead(min(ride_day)) OVER (PARTITION BY rider_id ORDER BY min(ride_day)) AS valid_to,
       program_user AS most_used_business_program_user_id, raw_type AS most_used_business_program_type,
       cleaned_type AS most_used_business_program_type_cleaned, sum(day_rides)::BIGINT AS business_rides
FROM spans
GROUP BY rider_id, program_user, raw_type, cleaned_type, span
