-- The density of each `curve` of `samples (curve, v)` on `grid (points, cut)`.
WITH shapes AS (
    SELECT curve, count(*) AS customers, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low, max(v) AS high,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM samples
    GROUP BY curve
    HAVING low < high
), spots AS (
    SELECT *, low - cut * h + point_no * (high - low + 2 * cut * h) / (points - 1) AS x
    FROM (SELECT *, unnest(range(points))::INT AS point_no FROM shapes, grid)
)
SELECT curve, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height,
    customers, q1, median, q3
FROM spots JOIN samples USING (curve)
GROUP BY ALL
