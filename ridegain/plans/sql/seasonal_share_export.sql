-- uses: valid_rides
SELECT number::INT AS ride_week,
       count(ride_id) AS year_23_24_weekly_rides,
       count(ride_id) / nullif(sum(count(ride_id)) OVER (), 0) AS pct_of_total
FROM range(1, 53) AS weeks (number)
LEFT JOIN (SELECT * FROM valid_rides WHERE is_business_ride AND isoyear(requested_utc) IN (2023, 2024))
  ON weekofyear(requested_utc) = number
GROUP BY number
