WITH records AS (
    SELECT DISTINCT * FROM enterprise_rides
), problems (ride_id, problem) AS (
    SELECT ride_id, 'missing_enterprise' FROM rides ANTI JOIN records USING (ride_id) WHERE is_business_ride
    UNION SELECT ride_id, 'missing_ride' FROM records ANTI JOIN rides USING (ride_id)
    UNION SELECT ride_id, 'several_orgs' FROM records GROUP BY ride_id HAVING count(DISTINCT org_id) > 1
    UNION
    SELECT ride_id, unnest([
        if(is_business_ride IS NOT TRUE, 'not_business', NULL),
        if(passenger_key IS DISTINCT FROM rider_id, 'rider_differs', NULL),
        if(status IS DISTINCT FROM ride_status, 'status_differs', NULL),
        if(records.requested_at IS DISTINCT FROM rides.requested_at, 'time_differs', NULL)
    ])
    FROM rides JOIN records USING (ride_id)
)
SELECT ride_id, problem, count(records.ride_id) AS enterprise_rows
FROM problems
LEFT JOIN records USING (ride_id)
WHERE problem IS NOT NULL
GROUP BY ride_id, problem
