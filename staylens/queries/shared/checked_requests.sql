-- Each distinct request with the reason why it is invalid, if it is.
WITH requests AS (
    SELECT DISTINCT request_id, caller_id, IF(json_valid(payload), payload, 'null')::JSON AS body FROM score_requests
), expected AS (
    SELECT unnest(['gender', 'internet_service', 'contract', 'payment_method']) AS name, ['VARCHAR'] AS kinds
    UNION ALL SELECT 'tenure', ['BIGINT', 'UBIGINT']
    UNION ALL SELECT unnest(['monthly_charges', 'total_charges']), ['BIGINT', 'UBIGINT', 'DOUBLE']
    UNION ALL SELECT unnest([
        'senior_citizen', 'partner', 'dependents', 'phone_service', 'multiple_lines', 'online_security',
        'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies',
        'paperless_billing'
    ]), ['BOOLEAN']
)
SELECT request_id, caller_id, body, CASE
    WHEN json_type(body) != 'OBJECT' THEN 'not_object'
    WHEN NOT bool_and(json_exists(body, name)) THEN 'missing_attribute'
    WHEN bool_or(json_type(body, name) != 'ARRAY') THEN 'not_list'
    WHEN NOT bool_and(list_has_all(kinds || ['NULL'], json_type(json_extract(body, name), '$[*]'))) THEN 'wrong_type'
    WHEN count(DISTINCT json_array_length(body, name)) > 1 THEN 'ragged'
    WHEN max(json_array_length(body, name)) = 0 THEN 'empty'
END AS reason
FROM requests, expected
GROUP BY request_id, caller_id, body
