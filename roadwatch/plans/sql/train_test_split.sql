WITH hand AS (
    SELECT doc_id, CAST(min(b) AS INTEGER) AS label, count(*) AS copies
    FROM corpus_labels WHERE b IS NOT NULL GROUP BY doc_id HAVING min(b) = max(b)
)
SELECT c.doc_id, h.label, (('0x' || substr(md5('40:' || CAST(c.doc_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 33 AS is_test FROM corpus c JOIN hand h ON h.doc_id = c.doc_id
