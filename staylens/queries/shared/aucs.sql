-- The AUC of each `part` of `samples (part, score, churn)`, from the leavers' rank sum.
SELECT
    part,
    count(*) AS scored,
    count(*) FILTER (churn) AS leavers,
    (sum(midrank) FILTER (churn) - leavers * (leavers + 1) / 2) / nullif(leavers * (scored - leavers), 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank
    FROM samples
    WINDOW ascending AS (PARTITION BY part ORDER BY score)
)
GROUP BY part
