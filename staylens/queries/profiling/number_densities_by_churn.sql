WITH grid AS (SELECT 200 AS points, 3 AS cut), samples AS (
    SELECT struct_pack(measure, churn) AS curve, v
    FROM (SELECT churn, tenure::DOUBLE AS tenure, monthly_charges, total_charges, charge_drift FROM {derived})
    UNPIVOT (v FOR measure IN (tenure, monthly_charges, total_charges, charge_drift))
    WHERE churn IS NOT NULL
), scaled AS (
    SELECT *, height * customers / used AS density
    FROM {curves} JOIN (SELECT curve.measure, count(*) AS used FROM samples GROUP BY ALL) ON measure = curve.measure
)
SELECT measure, curve.churn, point_no, x, IF(density < 1e-12, 0, density) AS density FROM scaled
