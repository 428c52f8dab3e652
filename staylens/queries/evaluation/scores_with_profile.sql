SELECT
    score_id,
    past_scores.customer_id,
    model_name,
    probability,
    subscribers.customer_id IS NOT NULL AS is_known,
    contract,
    tenure,
    monthly_charges
FROM past_scores LEFT JOIN subscribers USING (customer_id)
