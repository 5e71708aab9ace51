-- Every run of document words is compared with every benchmark window of its length.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, words[start:start + 12] AS run
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS start
        FROM worded WHERE kind = 'item' AND len(words) > 0
    )
), runs AS (
    SELECT id AS doc_id, start,
        list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS ahead
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM worded WHERE kind = 'document'
    )
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
        FROM runs
        JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(ahead)
        JOIN windows ON run = ahead[1:width]
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id
WHERE kind = 'document'
