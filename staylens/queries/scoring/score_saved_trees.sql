WITH RECURSIVE people AS {subscriber_people}, features AS MATERIALIZED {saved_features}, paths AS (
    SELECT DISTINCT id, node_id FROM features JOIN model_trees ON is_root AND features.feature = 'tenure'
    UNION ALL
    SELECT id, IF(value <= threshold, left_id, right_id)
    FROM paths JOIN model_trees USING (node_id) JOIN features USING (id, feature)
    WHERE NOT is_leaf
), margins AS (
    SELECT id AS customer_id, sum(leaf_value) AS margin
    FROM paths JOIN model_trees USING (node_id)
    WHERE is_leaf
    GROUP BY id
)
SELECT customer_id, margin, 1 / (1 + exp(-margin)) AS churn_probability, churn_probability > 0.5 AS churn_result
FROM subscribers LEFT JOIN margins USING (customer_id)
