WITH tokenized AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n, words[i : i + 9] AS wording
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS i
          FROM tokenized WHERE is_item AND len(words) > 0)
), spans AS (
    SELECT id, n, unnest([{'i': i, 'wording': words[i : i + n - 1]}
                          FOR i IN range(1, len(words) - n + 2)], max_depth := 2)
    FROM tokenized, (SELECT DISTINCT n FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(i, i + n)) AS word
          FROM spans JOIN item_windows USING (n, wording))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM tokenized LEFT JOIN hits USING (id)
WHERE NOT is_item
