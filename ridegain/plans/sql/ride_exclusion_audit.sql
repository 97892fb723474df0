-- uses: eligible_riders
SELECT date_trunc('month', ds::DATE)::DATE AS load_month,
       CASE
           WHEN ds < '2025-01-01' THEN 'before_cutoff'
           WHEN ride_status IS DISTINCT FROM 'finished' THEN 'not_finished'
           WHEN is_concierge_ride IS NOT FALSE THEN 'concierge'
           WHEN rider_payment_usd IS NULL THEN 'unpaid'
           WHEN is_business_ride IS NULL THEN 'unknown_purpose'
           WHEN rider_id IS NULL THEN 'no_rider_id'
           WHEN is_business_ride AND ride_id NOT IN (SELECT ride_id FROM enterprise_rides WHERE ds >= '2025-01-01')
               THEN 'no_enterprise_row'
           WHEN rider_id NOT IN (SELECT rider_id FROM eligible_riders) THEN 'rider_not_eligible'
           WHEN rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
           ELSE 'kept'
       END AS outcome,
       count(DISTINCT ride_id) AS num_rides
FROM rides
GROUP BY load_month, outcome
