SELECT *, regexp_extract(score_column, '[0-9]+')::INT AS fold
FROM past_searches UNPIVOT INCLUDE NULLS (auc FOR score_column IN (COLUMNS('^split[0-9]+_test_score$')))
