SELECT customer_id AS id, * EXCLUDE (customer_id, churn) FROM subscribers
