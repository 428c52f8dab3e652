-- The rows of `samples (part, score)` with their decile.
SELECT * EXCLUDE (c, n), IF(n = 1, 1, greatest(1, 10 - 10 * (c - 1) // nullif(n - 1, 0)))::INT AS decile
FROM (
    SELECT *, count(*) OVER (PARTITION BY part ORDER BY score) AS c, count(*) OVER (PARTITION BY part) AS n
    FROM samples
)
