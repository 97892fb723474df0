-- uses: described_rides, program_user_lifecycle
SELECT rider_id, ride_id, ds, requested_at, ride_request_region, is_business_ride,
       business_program_user_id, business_program_type, business_program_type_cleaned,
       most_used_business_program_user_id, most_used_business_program_type, most_used_business_program_type_cleaned,
       signed_up_at, created_at AS bp_created_at, bp_activated_at,
       created_at AS most_used_bp_created_at, most_used_bp_activated_at,
       (signed_up_at >= TIMESTAMPTZ '2025-08-04 00:00:00+00') IS TRUE AS has_signed_up_after_launch,
       (ds >= DATE '2025-08-04') IS TRUE AS has_requested_after_launch,
       user_type, sub_user_type, user_first_bp_activated_at
FROM described_rides
LEFT JOIN program_user_lifecycle ON program_user_id = most_used_business_program_user_id
