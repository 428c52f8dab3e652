WITH samples AS (
    SELECT struct_pack(model_name, contract) AS part, score, with_outcome.churn
    FROM {with_outcome} with_outcome LEFT JOIN subscribers USING (customer_id)
)
SELECT part.*, scored, leavers, auc FROM {aucs}
