WITH grid AS (SELECT 200 AS points, 3 AS cut), samples AS (
    SELECT contract AS curve, monthly_charges AS v FROM subscribers WHERE curve IS NOT NULL AND v IS NOT NULL
), scaled AS (
    SELECT *, height * customers / (SELECT count(*) FROM samples) AS density FROM {curves}
)
SELECT curve AS contract, point_no, x, IF(density < 1e-12, 0, density) AS density FROM scaled
