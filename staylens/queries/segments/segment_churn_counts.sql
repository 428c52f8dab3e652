SELECT segment, churn, count(*) AS customers FROM {segmented} WHERE churn IS NOT NULL GROUP BY ALL
