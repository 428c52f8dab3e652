WITH losses AS (
    SELECT sweep_id, k, min(loss) AS loss FROM past_sweeps WHERE loss IS NOT NULL GROUP BY ALL
), bends AS (
    SELECT here.*, round(fewer.loss + more.loss - 2 * here.loss, 6) AS curvature
    FROM losses here
    LEFT JOIN losses fewer ON fewer.sweep_id = here.sweep_id AND fewer.k = here.k - 1
    LEFT JOIN losses more ON more.sweep_id = here.sweep_id AND more.k = here.k + 1
)
SELECT
    *,
    curvature IS NOT NULL AND row_number() OVER (PARTITION BY sweep_id ORDER BY curvature DESC NULLS LAST, k) = 1
        AS is_elbow
FROM bends
