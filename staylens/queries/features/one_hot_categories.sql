WITH chosen AS (
    SELECT customer_id, is_holdout, column_name, level
    FROM {labelled} UNPIVOT (level FOR column_name IN (gender, internet_service, contract, payment_method))
), vocabulary AS (
    SELECT *, row_number() OVER (
        ORDER BY list_position(['gender', 'internet_service', 'contract', 'payment_method'], column_name), level
    )::INT - 1 AS feature_no
    FROM (SELECT DISTINCT column_name, level FROM chosen WHERE NOT is_holdout)
)
SELECT
    customer_id,
    column_name || '_' || vocabulary.level AS feature,
    feature_no,
    (chosen.level = vocabulary.level)::INT AS indicator
FROM chosen JOIN vocabulary USING (column_name)
