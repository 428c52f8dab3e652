WITH samples AS (
    SELECT 0 AS part, -tenure AS score, churn FROM {latest_lines} WHERE tenure IS NOT NULL AND churn IS NOT NULL
)
SELECT * EXCLUDE (part) FROM {gains}
