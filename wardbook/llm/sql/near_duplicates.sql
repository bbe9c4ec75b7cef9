WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM worded
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(' ', word, next_word) AS shingle
    FROM words WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared.size >= 80 * (x.size + y.size - shared.size)
), reached(row_no, other_id) AS (
    SELECT row_no, doc_id FROM sizes
    UNION
    SELECT b, other_id FROM reached JOIN links ON a = row_no
)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id,
    doc_id IS NOT DISTINCT FROM min(other_id) AS kept
FROM sizes JOIN reached USING (row_no)
GROUP BY row_no, doc_id, size
