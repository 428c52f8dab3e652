WITH grid AS (SELECT 100 AS points, 2 AS cut), samples AS MATERIALIZED (
    SELECT struct_pack(column_name, segment, churn) AS curve, try_cast(level AS DOUBLE) AS v
    FROM {segmented} JOIN {attribute_values} USING (customer_id, churn)
    WHERE role = 'numeric'
)
SELECT curve.*, point_no, x, IF(height < 1e-12, 0, height) AS density, customers, q1, median, q3 FROM {curves}
