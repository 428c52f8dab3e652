SELECT * FROM subscribers WHERE churn
