-- The logged scores whose outcome is known.
SELECT *, model_name AS part, probability AS score FROM past_scores WHERE probability IS NOT NULL AND churn IS NOT NULL
