-- One row per subscriber and attribute, with the value as text.
SELECT *, CASE
    WHEN column_name IN ('tenure', 'monthly_charges', 'total_charges') THEN 'numeric'
    WHEN column_name IN ('gender', 'internet_service', 'contract', 'payment_method') THEN 'categorical'
    ELSE 'binary'
END AS role
FROM (SELECT customer_id, churn, COLUMNS(* EXCLUDE (customer_id, churn))::VARCHAR FROM subscribers)
UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, churn))))
