SELECT *, count(*) OVER (PARTITION BY search_id) AS eligible
FROM (
    SELECT search_id, model_name, candidate_id, round(avg(auc), 9) AS mean_auc
    FROM {fold_scores}
    GROUP BY ALL
    HAVING count(auc) = count(*)
)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY mean_auc DESC, candidate_id) = 1
