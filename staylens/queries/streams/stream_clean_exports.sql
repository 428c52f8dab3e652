SELECT customer_id, line_id, * EXCLUDE (customer_id, line_id, exported_at) FROM {latest_lines}
