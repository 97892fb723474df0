-- The rides of managed riders that the report counts.
-- uses: described_rides
SELECT *
FROM described_rides
WHERE ds BETWEEN DATE '2025-08-04' AND DATE '2026-01-04'
  AND sub_user_type LIKE '%-managed'
  AND (user_type = 'pre-existing-user'
       OR (most_used_bp_activated_at AT TIME ZONE 'UTC') BETWEEN DATE '2025-08-04' AND starting_week_date + 6)
