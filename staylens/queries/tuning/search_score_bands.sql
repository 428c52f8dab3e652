SELECT
    search_id,
    CASE model_name
        WHEN 'logistic' THEN param_l1_ratio
        WHEN 'neighbours' THEN param_n_neighbors
        ELSE param_n_estimators
    END AS x,
    CASE model_name
        WHEN 'logistic' THEN regexp_replace(param_c::VARCHAR, '\.0$', '')
        WHEN 'neighbours' THEN param_weights
        WHEN 'forest' THEN param_min_samples_split::VARCHAR
        WHEN 'boosted' THEN param_max_depth::VARCHAR
        WHEN 'leafwise' THEN param_num_leaves::VARCHAR
    END AS hue,
    model_name,
    count(*) AS scores,
    avg(auc) AS mean_auc,
    avg(auc) - 1.96 * stddev_samp(auc) / sqrt(count(*)) AS band_low,
    avg(auc) + 1.96 * stddev_samp(auc) / sqrt(count(*)) AS band_high
FROM {fold_scores}
WHERE auc IS NOT NULL AND x IS NOT NULL AND hue IS NOT NULL
GROUP BY ALL
