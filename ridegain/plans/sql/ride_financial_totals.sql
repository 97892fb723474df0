SELECT ride_id, round(sum(COLUMNS(['bookings', 'net_revenue', 'post_marketing_margin'])), 2), count(*) AS line_count
FROM ride_financials
WHERE ds >= '2025-01-01'
GROUP BY ride_id
