SELECT caller_id, column_name, level, count(*) AS item_count, count(DISTINCT request_id) AS request_count
FROM {request_items} UNPIVOT (level FOR column_name IN (gender, internet_service, contract, payment_method))
WHERE column_name || '_' || level NOT IN (SELECT feature FROM model_inputs)
GROUP BY ALL
