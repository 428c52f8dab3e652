SELECT
    column_name,
    role,
    description,
    count(*) AS row_count,
    count(*) - count(level) AS null_count,
    count(DISTINCT level) AS distinct_count,
    churn_correlation
FROM {attribute_values}
LEFT JOIN column_notes USING (column_name)
LEFT JOIN (
    SELECT feature AS column_name, nullif(corr(value, churn::INT), 'NaN') AS churn_correlation
    FROM {encoded}
    GROUP BY feature
) USING (column_name)
GROUP BY ALL
