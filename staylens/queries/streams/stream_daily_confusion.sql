SELECT
    model_name,
    scored_at::DATE AS score_date,
    count(*) FILTER (probability > 0.5 AND churn) AS tp,
    count(*) FILTER (probability > 0.5 AND NOT churn) AS fp,
    count(*) FILTER (probability <= 0.5 AND churn) AS fn,
    count(*) FILTER (probability <= 0.5 AND NOT churn) AS tn
FROM {with_outcome}
GROUP BY ALL
