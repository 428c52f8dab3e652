WITH changes AS {latest_lines}
SELECT
    * EXCLUDE (line_id, exported_at),
    IF(customer_id IN (SELECT customer_id FROM subscribers), 'updated', 'inserted') AS action
FROM changes
UNION ALL
SELECT *, 'kept' FROM subscribers ANTI JOIN changes USING (customer_id)
