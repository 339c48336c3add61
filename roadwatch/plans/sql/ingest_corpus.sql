SELECT doc_id, text FROM corpus
