-- uses: described_rides
WITH days (table_name, ds) AS (
    SELECT 'rides', ds::DATE FROM rides
    UNION ALL SELECT 'enterprise_rides', ds::DATE FROM enterprise_rides
    UNION ALL SELECT 'program_rides', ds::DATE FROM program_rides
    UNION ALL SELECT 'ride_financials', ds::DATE FROM ride_financials
    UNION ALL SELECT 'program_user_events', ds::DATE FROM program_user_events
    UNION ALL SELECT 'ride_fact', ds FROM described_rides
), expected (table_name) AS (
    SELECT unnest(['rides', 'enterprise_rides', 'program_rides', 'ride_financials', 'program_user_events', 'ride_fact'])
)
SELECT table_name, count(days.table_name) AS row_count, min(ds) AS min_ds, max(ds) AS max_ds,
       count(DISTINCT ds) AS days_present, max_ds - min_ds + 1 - days_present AS days_missing
FROM expected
LEFT JOIN days USING (table_name)
GROUP BY table_name
