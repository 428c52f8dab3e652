SELECT
    customer_id,
    churn,
    row_number() OVER (ORDER BY md5(customer_id || ':1337'), customer_id) <= (count(*) OVER () + 4) // 5 AS is_holdout
FROM subscribers
WHERE churn IS NOT NULL
