SELECT * EXCLUDE (caller_id) FROM {request_items}
