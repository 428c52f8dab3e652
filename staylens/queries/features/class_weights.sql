SELECT customer_id, churn, n / (2 * alike) AS balanced_weight, IF(churn, (n - alike) / alike, 1) AS ratio_weight
FROM (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY churn) AS alike
    FROM subscribers
    WHERE churn IS NOT NULL
)
