WITH steps AS (
    SELECT model_name, probability AS threshold, count(*) FILTER (churn) AS tp, count(*) FILTER (NOT churn) AS fp
    FROM {with_outcome}
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM {with_outcome}
)
SELECT
    model_name,
    row_number() OVER descending - 1 AS point_no,
    threshold,
    sum(fp) OVER descending / nullif(sum(fp) OVER (PARTITION BY model_name), 0) AS fpr,
    sum(tp) OVER descending / nullif(sum(tp) OVER (PARTITION BY model_name), 0) AS tpr
FROM steps
WINDOW descending AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
