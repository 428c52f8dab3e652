SELECT
    column_name,
    count(*) FILTER (regexp_matches(raw_value, '(?s)^No .')) AS collapsed_count,
    count(DISTINCT regexp_replace(raw_value, '(?s)^No .+', 'No')) AS distinct_count,
    distinct_count = 2 AND column_name != 'gender' AS is_flag
FROM (SELECT COLUMNS(* EXCLUDE (line_id, exported_at, customer_id))::VARCHAR FROM subscriber_exports)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
