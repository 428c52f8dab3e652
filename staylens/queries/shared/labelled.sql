-- The complete subscribers with a known outcome.
SELECT *, ('0x' || left(md5(customer_id || ':1337'), 8))::BIGINT % 100 < 20 AS is_holdout
FROM subscribers
WHERE COLUMNS(*) IS NOT NULL
