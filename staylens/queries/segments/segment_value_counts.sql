SELECT segment, column_name, level, count(*) AS customers
FROM {segmented} JOIN {attribute_values} USING (customer_id)
WHERE role != 'numeric'
GROUP BY ALL
