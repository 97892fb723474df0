-- uses: rider_ride_union, ride_financial_totals
SELECT ride_id, rider_id, business_program_user_id, billed.org_id,
       (SELECT min(sales_segment) FROM org_segments WHERE org_id = billed.org_id) AS sales_segment,
       (SELECT min(account_id) FROM program_users WHERE bp_user_id = business_program_user_id) AS account_id,
       bookings, net_revenue, post_marketing_margin
FROM rider_ride_union
LEFT JOIN (
    SELECT DISTINCT ON (ride_id) ride_id, org_id FROM enterprise_rides ORDER BY ride_id, ds DESC, org_id NULLS LAST
) AS billed USING (ride_id)
LEFT JOIN ride_financial_totals USING (ride_id)
WHERE is_business_ride
