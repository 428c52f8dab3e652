WITH held AS (
    SELECT *, [gender, internet_service, contract, payment_method] AS own FROM subscribers
), vocabulary AS (
    SELECT coalesce(list(struct_pack(place, level) ORDER BY place, level), []) AS levels
    FROM (SELECT DISTINCT generate_subscripts(own, 1) AS place, unnest(own) AS level FROM held)
    WHERE level IS NOT NULL
)
SELECT held.* EXCLUDE (gender, internet_service, contract, payment_method, churn, own),
       len(levels)::INT AS indicator_count,
       array_to_string([(own[entry.place] IS NOT DISTINCT FROM entry.level)::INT FOR entry IN levels], '') AS indicators
FROM held, vocabulary
