WITH samples AS (
    SELECT *, struct_pack(contract, churn) AS box, monthly_charges AS v
    FROM subscribers
    WHERE contract IS NOT NULL AND churn IS NOT NULL AND v IS NOT NULL
)
SELECT box.*, * EXCLUDE (box) FROM {boxes}
