WITH samples AS (
    SELECT struct_pack(is_premium, churn) AS box, addon_count::DOUBLE AS v FROM {derived} WHERE churn IS NOT NULL
)
SELECT box.*, * EXCLUDE (box) FROM {boxes}
