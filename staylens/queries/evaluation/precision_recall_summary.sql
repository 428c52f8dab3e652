SELECT
    model_name,
    avg(churn::INT) FILTER (probability > 0.5) AS precision_score,
    avg((probability > 0.5)::INT) FILTER (churn) AS recall_score,
    2 * count(*) FILTER (probability > 0.5 AND churn)
        / nullif(count(*) FILTER (probability > 0.5) + count(*) FILTER (churn), 0) AS f1_score,
    avg(rate_above) FILTER (churn) AS average_precision
FROM (
    SELECT *, avg(churn::INT) OVER (PARTITION BY model_name ORDER BY probability DESC) AS rate_above
    FROM {with_outcome}
)
GROUP BY model_name
