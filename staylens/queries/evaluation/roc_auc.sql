WITH samples AS {with_outcome}
SELECT part AS model_name, scored, leavers, auc FROM {aucs}
