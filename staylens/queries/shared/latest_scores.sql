SELECT *, count(*) OVER (PARTITION BY customer_id, model_name) AS times_scored
FROM past_scores
WHERE customer_id IS NOT NULL AND probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
