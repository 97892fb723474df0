-- uses: rider_latest_activation
SELECT week, weekofyear(week)::INT AS week_num, isoyear(week)::INT AS year_num,
       business_program_type_cleaned, activation_type, count(*) AS count_activations
FROM (SELECT *, date_trunc('week', bp_activated_at AT TIME ZONE 'UTC')::DATE AS week FROM rider_latest_activation)
GROUP BY ALL
