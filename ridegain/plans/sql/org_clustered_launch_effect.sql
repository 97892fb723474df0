-- uses: rider_week_panel, dominant_program, program_first_activation, launch_difference_in_differences
WITH changes AS (
    SELECT outcome, rider_id, arm,
           avg(taken) FILTER (relative_week >= 0) - avg(taken) FILTER (relative_week < 0) AS change
    FROM (
        SELECT *, unnest(['business', 'personal', 'total']) AS outcome,
               unnest([business_rides, personal_rides, business_rides + personal_rides]) AS taken
        FROM rider_week_panel
    )
    GROUP BY ALL
), scores AS (
    SELECT outcome, coalesce('org ' || org_id, 'rider ' || rider_id) AS cluster_name,
           if(arm = 'managed', 1, -1) * (change - avg(change) OVER own_arm) / count(*) OVER own_arm AS score
    FROM changes
    JOIN dominant_program USING (rider_id)
    LEFT JOIN program_first_activation ON business_program_user_id = most_used_business_program_user_id
    WINDOW own_arm AS (PARTITION BY outcome, arm)
), spread AS (
    SELECT outcome, count(*) AS g, sum(members) AS n, sum(total * total) AS squares
    FROM (SELECT outcome, count(*) AS members, sum(score) AS total FROM scores GROUP BY outcome, cluster_name)
    GROUP BY outcome
)
SELECT outcome, managed_riders, organic_riders, coalesce(g, 0) AS clusters, effect, std_error AS rider_std_error,
       clustered AS std_error, effect - 1.96 * clustered AS ci_low, effect + 1.96 * clustered AS ci_high
FROM (
    SELECT *, if(least(g, managed_riders, organic_riders) >= 2, sqrt(squares * g / (g - 1) * (n - 1) / (n - 2)), NULL)
              AS clustered
    FROM launch_difference_in_differences
    LEFT JOIN spread USING (outcome)
)
