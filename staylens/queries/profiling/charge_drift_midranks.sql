SELECT
    customer_id,
    charge_drift,
    count(*) OVER (PARTITION BY charge_drift) AS tied,
    rank() OVER (ORDER BY charge_drift) + (tied - 1) / 2 AS midrank
FROM {derived}
WHERE charge_drift IS NOT NULL
