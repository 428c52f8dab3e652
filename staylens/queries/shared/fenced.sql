-- The rows of `samples (box, v)` with their box's quartiles and the side on which an outlier lies.
SELECT *, CASE
    WHEN v < round(q1 - 1.5 * (q3 - q1), 6) THEN 'low'
    WHEN v > round(q3 + 1.5 * (q3 - q1), 6) THEN 'high'
END AS side
FROM samples JOIN (
    SELECT box, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM samples
    GROUP BY box
) USING (box)
