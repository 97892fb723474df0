-- Distinct finished, paid rides that were not booked for someone else.
SELECT DISTINCT *, requested_at AT TIME ZONE 'UTC' AS requested_utc
FROM rides
WHERE ride_status = 'finished' AND is_concierge_ride = false AND rider_payment_usd IS NOT NULL
