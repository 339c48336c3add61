SELECT text, count(*) AS copies, min(doc_id) AS first_doc_id FROM corpus GROUP BY text HAVING count(*) >= 2
