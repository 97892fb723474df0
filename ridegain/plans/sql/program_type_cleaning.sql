-- uses: rider_ride_union, program_first_activation
SELECT business_program_user_id,
       business_program_type,
       CASE
           WHEN business_program_type IN ('autopay', 'manual expense')
               THEN if(bp_rewards_eligible = 'Eligible', 'managed', 'organic')
           WHEN business_program_type IS NOT NULL THEN business_program_type
           WHEN first_activated_at IS NOT NULL
               THEN if(first_activated_at < TIMESTAMPTZ '2021-08-12 00:00:00+00', 'pre-btp', 'organic')
       END AS business_program_type_cleaned,
       count(*) AS num_rides
FROM rider_ride_union
LEFT JOIN program_first_activation USING (business_program_user_id)
LEFT JOIN orgs USING (org_id)
GROUP BY ALL
