WITH latest AS (
    SELECT * FROM {with_outcome}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
), samples AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY customer_id) = (SELECT count(DISTINCT model_name) FROM latest)
)
SELECT
    part AS model_name,
    scored AS customers,
    leavers,
    auc,
    row_number() OVER (ORDER BY auc DESC NULLS LAST, part)::INT AS rank_no
FROM {aucs}
