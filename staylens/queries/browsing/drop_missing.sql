SELECT * FROM subscribers WHERE COLUMNS(* EXCLUDE (churn)) IS NOT NULL
