SELECT customer_id, row_number() OVER (ORDER BY customer_id)::INT AS row_no, * EXCLUDE (customer_id, churn)
FROM subscribers
QUALIFY row_no <= 5
