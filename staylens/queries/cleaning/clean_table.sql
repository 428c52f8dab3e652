SELECT * EXCLUDE (line_id, exported_at) FROM {clean_lines}
