WITH importances AS (
    SELECT 'abs_weight' AS measure, feature, abs(weight) AS importance FROM model_weights WHERE feature != 'intercept'
    UNION ALL
    SELECT 'split_count', feature, count(*) FROM model_trees WHERE NOT is_leaf GROUP BY feature
    UNION ALL
    SELECT 'gain', feature, avg(gain) / sum(avg(gain)) OVER () FROM model_trees WHERE NOT is_leaf GROUP BY feature
)
SELECT
    measure,
    row_number() OVER (PARTITION BY measure ORDER BY importance DESC, feature)::INT AS rank_no,
    feature,
    importance
FROM importances
QUALIFY rank_no <= 10
