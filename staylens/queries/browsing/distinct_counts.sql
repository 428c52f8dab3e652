SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(level) AS null_count,
    count(DISTINCT level) AS distinct_count
FROM {attribute_values}
GROUP BY column_name
