-- uses: eligible_riders
SELECT DISTINCT ON (business_program_user_id)
       business_program_user_id,
       record.requested_at AS first_activated_at,
       CASE WHEN record.requested_at IS NOT NULL THEN record.org_id END AS org_id
FROM program_rides AS tag
JOIN enterprise_rides AS record USING (ride_id)
WHERE least(tag.ds, record.ds) >= '2021-05-01' AND status = 'finished' AND business_program_user_id IS NOT NULL
  AND passenger_key IN (SELECT rider_id FROM eligible_riders)
ORDER BY business_program_user_id, record.requested_at NULLS LAST, record.org_id NULLS LAST
