SELECT count(*) AS row_count, (SELECT count(*) - 2 FROM (DESCRIBE subscribers))::INT AS column_count FROM subscribers
