SELECT doc_id - (SELECT min(doc_id) FROM corpus) AS line_index, text FROM corpus
