WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
positioned AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
            lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM positioned
    WINDOW onward AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n_words - 5, 0)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b, common = x.n_shingles AND common = y.n_shingles AS equal
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT
    doc_id,
    n_shingles,
    min(other) AS component_id,
    coalesce((SELECT min(b) FROM links WHERE a = doc_id AND equal), doc_id) AS class_id,
    doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
