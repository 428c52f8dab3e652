SELECT * EXCLUDE (churn) FROM subscribers
