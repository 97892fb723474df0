-- uses: activation_matrix
WITH launches AS (
    SELECT unnest(generate_series(DATE '2023-01-02', DATE '2025-03-03', INTERVAL 7 DAYS))::DATE AS launch_week
    UNION ALL
    SELECT DATE '2025-08-04'
), lines AS (
    SELECT activation_type, launch_week,
           if(count(DISTINCT organic) = 1, 0, regr_slope(managed, organic)) AS slope,
           avg(managed) - slope * avg(organic) AS intercept
    FROM launches
    JOIN activation_matrix ON week <= launch_week
    GROUP BY activation_type, launch_week
), errors AS (
    SELECT activation_type, launch_week, managed AS actual, managed - (intercept + slope * organic) AS error
    FROM lines
    JOIN activation_matrix USING (activation_type)
    WHERE week - launch_week BETWEEN 0 AND 21 * 7
)
SELECT activation_type, launch_week, launch_week < DATE '2025-08-04' AS is_placebo, count(*) AS weeks,
       sum(actual)::BIGINT AS managed, sum(error) AS net_excess, sum(greatest(error, 0)) AS clipped_excess,
       clipped_excess / nullif(managed, 0) AS excess_share
FROM errors
GROUP BY activation_type, launch_week
