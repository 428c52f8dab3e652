SELECT * EXCLUDE (line_id, exported_at) REPLACE (
    nullif(customer_id, '') AS customer_id,
    nullif(gender, '') AS gender,
    nullif(internet_service, '') AS internet_service,
    nullif(contract, '') AS contract,
    nullif(payment_method, '') AS payment_method
)
FROM {clean_lines}
