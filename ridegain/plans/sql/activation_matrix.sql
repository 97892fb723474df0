-- uses: weekly_activations
SELECT activation_type,
       week,
       sum(if(kind = 'managed', count_activations, 0))::BIGINT AS managed,
       sum(if(kind = 'organic', count_activations, 0))::BIGINT AS organic,
       sum(if(kind = 'pre-btp', count_activations, 0))::BIGINT AS pre_btp,
       sum(if(kind IN ('managed', 'organic', 'pre-btp'), 0, count_activations))::BIGINT AS other_types
FROM (SELECT *, business_program_type_cleaned AS kind FROM weekly_activations)
WHERE week IS NOT NULL AND kind IS NOT NULL
GROUP BY ALL
