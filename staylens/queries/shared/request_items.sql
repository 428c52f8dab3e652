SELECT
    request_id,
    caller_id,
    unnest(range(json_array_length(body, 'gender')::BIGINT))::INT AS item_no,
    unnest(body ->> '$.gender[*]') AS gender,
    unnest(body ->> '$.tenure[*]')::BIGINT AS tenure,
    unnest(body ->> '$.internet_service[*]') AS internet_service,
    unnest(body ->> '$.contract[*]') AS contract,
    unnest(body ->> '$.payment_method[*]') AS payment_method,
    unnest(body ->> '$.monthly_charges[*]')::DOUBLE AS monthly_charges,
    unnest(body ->> '$.total_charges[*]')::DOUBLE AS total_charges,
    unnest(body ->> '$.senior_citizen[*]')::BOOLEAN AS senior_citizen,
    unnest(body ->> '$.partner[*]')::BOOLEAN AS partner,
    unnest(body ->> '$.dependents[*]')::BOOLEAN AS dependents,
    unnest(body ->> '$.phone_service[*]')::BOOLEAN AS phone_service,
    unnest(body ->> '$.multiple_lines[*]')::BOOLEAN AS multiple_lines,
    unnest(body ->> '$.online_security[*]')::BOOLEAN AS online_security,
    unnest(body ->> '$.online_backup[*]')::BOOLEAN AS online_backup,
    unnest(body ->> '$.device_protection[*]')::BOOLEAN AS device_protection,
    unnest(body ->> '$.tech_support[*]')::BOOLEAN AS tech_support,
    unnest(body ->> '$.streaming_tv[*]')::BOOLEAN AS streaming_tv,
    unnest(body ->> '$.streaming_movies[*]')::BOOLEAN AS streaming_movies,
    unnest(body ->> '$.paperless_billing[*]')::BOOLEAN AS paperless_billing
FROM {checked_requests}
WHERE reason IS NULL
