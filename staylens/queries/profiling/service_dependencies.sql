SELECT
    service,
    column_name,
    count(*) FILTER (level = 'true') AS subscribed,
    count(*) FILTER (level = 'true' AND IF(service = 'phone service', NOT phone_service, internet_service = 'No'))
        AS without_service
FROM {attribute_values}
JOIN subscribers USING (customer_id)
JOIN column_notes USING (column_name)
JOIN (VALUES ('phone service'), ('internet service')) services (service) ON contains(description, service)
WHERE role = 'binary' AND column_name != 'phone_service'
GROUP BY ALL
