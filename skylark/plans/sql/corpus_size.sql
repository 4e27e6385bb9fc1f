-- Number of corpus documents, empty ones included.
SELECT count(*) AS n_docs FROM corpus_files
