-- The ten files most relevant to each keyword list by TF-IDF.
WITH lists AS (
  SELECT DISTINCT list_name, lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS term FROM track_terms
),
postings AS (
  SELECT file_name, term, count(*) AS n
  FROM (SELECT file_name, unnest(regexp_extract_all(lower(text), '[^ \t\n\r\f]+')) AS term FROM corpus_files)
  GROUP BY ALL
),
weights AS (
  SELECT term, file_name,
    n / sum(n) OVER (PARTITION BY term) * log10((SELECT count(*) FROM corpus_files) / count(*) OVER (PARTITION BY term)) AS weight
  FROM postings
),
scored AS (
  SELECT list_name, file_name, round(sum(weight), 12) AS score, count(*) AS matched
  FROM weights JOIN lists USING (term) GROUP BY ALL
)
SELECT list_name, rank, file_name, score, matched FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY list_name ORDER BY score DESC, file_name) AS INTEGER) AS rank
  FROM scored WHERE score > 0) WHERE rank <= 10
