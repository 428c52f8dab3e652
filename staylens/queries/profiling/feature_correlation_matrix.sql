WITH encoded AS MATERIALIZED {encoded}
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    regr_count(a.value, b.value)::BIGINT AS pairs,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM encoded a JOIN encoded b USING (customer_id)
GROUP BY ALL
