WITH grid AS (SELECT 100 AS points, 2 AS cut), samples AS (
    SELECT struct_pack(senior_citizen, churn) AS curve, monthly_charges AS v
    FROM subscribers
    WHERE senior_citizen IS NOT NULL AND churn IS NOT NULL AND v IS NOT NULL
)
SELECT curve.*, point_no, x, IF(height < 1e-12, 0, height) AS density, customers, q1, median, q3 FROM {curves}
