SELECT request_id, caller_id, reason FROM {checked_requests} WHERE reason IS NOT NULL
