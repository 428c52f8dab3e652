SELECT customer_id, model_name, score_id, probability, times_scored FROM {latest_scores}
