-- uses: activation_matrix, linear_model_fit
SELECT activation_type, week, if(week <= DATE '2025-08-04', 'train', 'test') AS phase, managed, organic,
       intercept + slope * organic AS predicted_managed, managed - predicted_managed AS error
FROM activation_matrix
LEFT JOIN linear_model_fit USING (activation_type)
