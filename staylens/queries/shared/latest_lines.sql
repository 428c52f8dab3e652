SELECT * FROM {clean_lines}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, line_id DESC) = 1
