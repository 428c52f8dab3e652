SELECT candidate_id, fold, search_id, model_name, auc FROM {fold_scores}
