-- The saved logistic model's answer for each row of `people`.
SELECT id, 1 / (1 + exp(-z)) > 0.5 AS churn_result, 1 / (1 + exp(-z)) AS churn_probability
FROM people
LEFT JOIN (
    SELECT id, sum(weight * value) + (SELECT weight FROM model_weights WHERE feature = 'intercept') AS z
    FROM {saved_features} JOIN model_weights USING (feature)
    GROUP BY id
) USING (id)
