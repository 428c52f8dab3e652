WITH samples AS {with_outcome}
SELECT
    model_name,
    scored,
    leavers,
    auc,
    count(*) FILTER (probability > 0.5 AND churn) AS tp,
    count(*) FILTER (probability > 0.5 AND NOT churn) AS fp,
    count(*) FILTER (probability <= 0.5 AND churn) AS fn,
    count(*) FILTER (probability <= 0.5 AND NOT churn) AS tn,
    count(*) FILTER (churn AND decile <= 2) / nullif(leavers, 0) AS gain_top_fifth,
    count(*) FILTER (churn AND decile <= 5) / nullif(leavers, 0) AS gain_top_half,
    10 * count(*) FILTER (churn AND decile = 1) / nullif(leavers, 0) AS lift_top_tenth
FROM {deciles} JOIN {aucs} USING (part)
GROUP BY model_name, scored, leavers, auc
