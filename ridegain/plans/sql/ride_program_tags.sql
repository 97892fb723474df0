SELECT ride_id, min(COLUMNS('business_program_.*'))
FROM program_rides
WHERE ds >= '2025-01-01'
GROUP BY ride_id
