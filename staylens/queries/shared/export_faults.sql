-- One row per export line and value that does not parse.
SELECT DISTINCT line_id, column_name, raw_value
FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM subscriber_exports)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    customer_id, total_charges, senior_citizen, partner, dependents, phone_service, multiple_lines,
    online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
    paperless_billing, churn
))
WHERE CASE column_name
    WHEN 'customer_id' THEN raw_value IS NULL
    WHEN 'senior_citizen' THEN raw_value NOT IN ('0', '1')
    WHEN 'total_charges' THEN NOT regexp_full_match(raw_value, ' |-?[0-9]+(\.[0-9]+)?')
    ELSE NOT regexp_full_match(raw_value, '(?s)Yes|No|No .+')
END
