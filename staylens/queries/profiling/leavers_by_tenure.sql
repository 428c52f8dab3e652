SELECT *, sum(leavers) OVER (ORDER BY tenure) / nullif(sum(leavers) OVER (), 0) AS share
FROM (
    SELECT tenure, count(*) FILTER (churn) AS leavers
    FROM subscribers
    WHERE tenure IS NOT NULL AND churn IS NOT NULL
    GROUP BY tenure
)
