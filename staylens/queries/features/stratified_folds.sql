SELECT customer_id, churn, ((row_number() OVER (PARTITION BY churn ORDER BY customer_id) - 1) % 5)::INT AS fold
FROM subscribers
WHERE churn IS NOT NULL
