WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), tokens AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS ahead
    FROM (
        SELECT row_no, id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, row_number() OVER () AS row_no FROM texts)
    )
), phrases AS (
    SELECT DISTINCT id AS item_id, word, ahead[1:10] AS phrase
    FROM tokens
    WHERE is_item AND (place = 1 OR len(ahead) >= 10)
), stretches AS (
    SELECT id AS doc_id, place, word, length, gaps, ahead[1:length + gaps] AS stretch
    FROM tokens, (SELECT DISTINCT len(phrase) AS length FROM phrases), range(3) AS allowed(gaps)
    WHERE NOT is_item AND len(ahead) >= length + gaps
), matches AS (
    SELECT doc_id, item_id, gaps, unnest(range(place, place + length)) AS place
    FROM stretches JOIN phrases ON stretches.word = phrases.word AND stretch[-1] = phrase[-1] AND length = len(phrase)
    WHERE ' ' || array_to_string(stretch, '  ') || ' ' LIKE ' ' || array_to_string(phrase, ' % ') || ' '
), findings AS (
    SELECT doc_id,
           count(DISTINCT place) FILTER (gaps = 0) AS n_hit,
           count(DISTINCT item_id) FILTER (gaps = 0) AS n_items,
           list_sort(list(DISTINCT item_id::VARCHAR) FILTER (gaps = 0 AND item_id IS NOT NULL)) AS items,
           count(DISTINCT item_id) AS n_any
    FROM matches
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AS contaminated,
       coalesce(n_any - n_items, 0) AS n_near_items
FROM texts LEFT JOIN findings ON id = doc_id
WHERE NOT is_item
