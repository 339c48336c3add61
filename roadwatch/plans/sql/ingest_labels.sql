WITH hand AS (
    SELECT doc_id, CAST(min(b) AS INTEGER) AS label, count(*) AS copies
    FROM corpus_labels WHERE b IS NOT NULL GROUP BY doc_id HAVING min(b) = max(b)
)
SELECT doc_id, label, copies FROM hand
