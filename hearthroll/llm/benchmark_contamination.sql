WITH worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM worded WHERE is_item AND len(words) > 0
),
doc_windows AS (
    SELECT id, width, place,
           string_agg(word, ' ') OVER (
               PARTITION BY id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE NOT is_item),
         (SELECT DISTINCT width FROM item_windows)
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS hit
          FROM doc_windows JOIN item_windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
