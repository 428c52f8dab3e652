SELECT
    *,
    sum(leavers) OVER (PARTITION BY part ORDER BY decile) / nullif(sum(leavers) OVER (PARTITION BY part), 0) AS gain,
    gain * 10 / decile AS lift
FROM (SELECT part, decile, count(*) AS customers, count(*) FILTER (churn) AS leavers FROM {deciles} GROUP BY ALL)
