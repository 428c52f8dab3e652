-- The sound export lines, typed.
SELECT
    line_id,
    exported_at,
    customer_id,
    regexp_replace(gender, '(?s)^No .+', 'No') AS gender,
    tenure,
    regexp_replace(internet_service, '(?s)^No .+', 'No') AS internet_service,
    regexp_replace(contract, '(?s)^No .+', 'No') AS contract,
    regexp_replace(payment_method, '(?s)^No .+', 'No') AS payment_method,
    monthly_charges,
    replace(total_charges, ' ', '0')::DOUBLE AS total_charges,
    senior_citizen = 1 AS senior_citizen,
    partner = 'Yes' AS partner,
    dependents = 'Yes' AS dependents,
    phone_service = 'Yes' AS phone_service,
    multiple_lines = 'Yes' AS multiple_lines,
    online_security = 'Yes' AS online_security,
    online_backup = 'Yes' AS online_backup,
    device_protection = 'Yes' AS device_protection,
    tech_support = 'Yes' AS tech_support,
    streaming_tv = 'Yes' AS streaming_tv,
    streaming_movies = 'Yes' AS streaming_movies,
    paperless_billing = 'Yes' AS paperless_billing,
    churn = 'Yes' AS churn
FROM subscriber_exports ANTI JOIN {export_faults} USING (line_id)
