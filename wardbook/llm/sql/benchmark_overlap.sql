WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), words AS (
    SELECT row_no, item_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), onward AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), hits AS (
    SELECT doc.row_no, item.item_id, unnest(range(doc.place, doc.place + least(item.n_words, 10))) AS place
    FROM onward doc JOIN onward item USING (word)
    WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL
        AND item.place <= greatest(item.n_words - 9, 1)
        AND starts_with(doc.next_words, item.next_words)
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE item_id IS NULL
