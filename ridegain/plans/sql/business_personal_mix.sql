-- uses: described_rides
SELECT sub_user_type, starting_week_date,
       count(*) FILTER (is_business_ride) AS business_rides,
       count(*) FILTER (NOT is_business_ride) AS personal_rides,
       count(DISTINCT rider_id) AS active_riders,
       count(DISTINCT (rider_id, is_business_ride)) - active_riders AS mixed_riders,
       business_rides / count(*) AS business_share
FROM described_rides
WHERE requested_at IS NOT NULL
GROUP BY sub_user_type, starting_week_date
