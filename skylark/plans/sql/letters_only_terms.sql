-- Term counts per document after keeping only ASCII letters of each piece.
SELECT term, doc_id, count(*) AS n FROM (
  SELECT file_name AS doc_id, regexp_replace(unnest(string_split_regex(text, '[ \r\n]')), '[^a-zA-Z]', '', 'g') AS term
  FROM corpus_files)
WHERE term <> '' GROUP BY term, doc_id
