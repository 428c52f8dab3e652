SELECT customer_id, segment, COLUMNS('distance_.') FROM {segmented}
