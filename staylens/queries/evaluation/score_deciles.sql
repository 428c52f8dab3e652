WITH samples AS (SELECT *, model_name AS part, probability AS score FROM past_scores WHERE probability IS NOT NULL)
SELECT score_id, model_name, probability, decile FROM {deciles}
