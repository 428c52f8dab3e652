SELECT
    model_name,
    threshold_pct,
    count(*) FILTER (probability > threshold_pct / 100 AND churn) AS tp,
    count(*) FILTER (probability > threshold_pct / 100 AND NOT churn) AS fp,
    count(*) FILTER (probability <= threshold_pct / 100 AND churn) AS fn,
    count(*) FILTER (probability <= threshold_pct / 100 AND NOT churn) AS tn
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {with_outcome})
GROUP BY model_name, threshold_pct
