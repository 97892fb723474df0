-- uses: linear_model_predictions
SELECT activation_type, week, managed, predicted AS predicted_managed,
       if(managed < predicted, 0, managed - predicted) AS addl_activations,
       addl_activations / nullif(managed, 0) AS perc_addl_activations
FROM (SELECT *, round_even(round(predicted_managed, 9), 0)::BIGINT AS predicted FROM linear_model_predictions)
WHERE week >= DATE '2025-08-04'
