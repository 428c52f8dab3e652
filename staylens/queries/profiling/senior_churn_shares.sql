SELECT senior_citizen, churn, count(*) AS customers, count(*) / (SELECT count(*) FROM subscribers) AS share
FROM subscribers
WHERE senior_citizen IS NOT NULL AND churn IS NOT NULL
GROUP BY senior_citizen, churn
