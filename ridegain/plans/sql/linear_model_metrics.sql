-- uses: linear_model_predictions
SELECT activation_type, phase, count(*) AS weeks, avg(abs(error)) AS mae, avg(error ** 2) AS mse,
       sqrt(avg(error ** 2)) AS rmse,
       if(count(DISTINCT managed) > 1, 1 - sum(error ** 2) / (count(*) * var_pop(managed)), NULL) AS r2
FROM linear_model_predictions
WHERE predicted_managed IS NOT NULL
GROUP BY activation_type, phase
