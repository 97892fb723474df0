-- uses: rider_ride_union
SELECT DISTINCT ON (rider_id)
       rider_id,
       business_program_user_id AS most_used_business_program_user_id,
       business_program_type AS most_used_business_program_type,
       count(*) AS count_rides
FROM rider_ride_union
WHERE is_business_ride AND rider_id IS NOT NULL
GROUP BY ALL
ORDER BY rider_id, count_rides DESC, 2 NULLS LAST, 3 NULLS LAST
