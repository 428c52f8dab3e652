-- Each subscriber's numbers, flags and indicators of every level found.
WITH attribute_values AS {attribute_values}
SELECT
    customer_id,
    churn,
    column_name AS feature,
    CASE role WHEN 'binary' THEN (level = 'true')::DOUBLE ELSE try_cast(level AS DOUBLE) END AS value
FROM attribute_values
WHERE role != 'categorical'
UNION ALL
SELECT customer_id, churn, column_name || '_' || known.level, (own.level IS NOT DISTINCT FROM known.level)::DOUBLE
FROM attribute_values own
JOIN (
    SELECT DISTINCT column_name, level FROM attribute_values WHERE role = 'categorical' AND level IS NOT NULL
) known USING (column_name)
