SELECT churn, column_name, level, count(*) AS customers
FROM {attribute_values}
WHERE role != 'numeric' AND level IS NOT NULL AND churn IS NOT NULL
GROUP BY ALL
