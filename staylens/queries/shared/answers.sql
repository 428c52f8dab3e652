WITH people AS MATERIALIZED (
    SELECT struct_pack(request_id, item_no) AS id, * EXCLUDE (request_id, caller_id, item_no) FROM {request_items}
)
SELECT id.request_id, id.item_no, churn_result, churn_probability FROM {predictions}
