SELECT *, row_number() OVER (ORDER BY round(r, 9) NULLS LAST, feature)::INT AS rank_no
FROM (
    SELECT feature, regr_count(value, churn::INT)::BIGINT AS pairs, nullif(corr(value, churn::INT), 'NaN') AS r
    FROM {encoded}
    GROUP BY feature
)
