SELECT churn, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM subscribers
WHERE churn IS NOT NULL
GROUP BY churn
