SELECT is_premium, churn, count(*) AS customers FROM {derived} WHERE churn IS NOT NULL GROUP BY ALL
