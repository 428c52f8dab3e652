WITH grid AS (SELECT 200 AS points, 3 AS cut), samples AS (
    SELECT column_name AS curve, try_cast(level AS DOUBLE) AS v
    FROM {attribute_values}
    WHERE role = 'numeric' AND level IS NOT NULL
)
SELECT curve AS column_name, point_no, x, IF(height < 1e-12, 0, height) AS density FROM {curves}
