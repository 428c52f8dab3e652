SELECT customer_id, score_id, probability, row_number() OVER (ORDER BY probability DESC, customer_id) AS risk_rank
FROM {latest_scores}
WHERE model_name = 'stack'
