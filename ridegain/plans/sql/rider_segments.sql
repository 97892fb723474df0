-- uses: rider_first_activation, dominant_program, program_type_cleaning
SELECT rider_id,
       user_first_bp_activated_at,
       business_program_type_cleaned AS most_used_business_program_type_cleaned,
       CASE
           WHEN user_first_bp_activated_at IS NULL THEN 'missing_data_to_identify'
           WHEN user_first_bp_activated_at < TIMESTAMPTZ '2025-08-04 00:00:00+00' THEN 'pre-existing-user'
           ELSE if(signup_at >= TIMESTAMPTZ '2025-08-04 00:00:00+00', 'new-user-NP', 'new-user-PP')
       END AS user_type,
       if(user_first_bp_activated_at IS NOT NULL AND business_program_type_cleaned IN ('managed', 'organic'),
          user_type || '-' || business_program_type_cleaned,
          'missing_data_to_identify') AS sub_user_type
FROM rider_first_activation
JOIN riders USING (rider_id)
JOIN dominant_program USING (rider_id)
JOIN program_type_cleaning
  ON business_program_user_id IS NOT DISTINCT FROM most_used_business_program_user_id
 AND business_program_type IS NOT DISTINCT FROM most_used_business_program_type
