-- Three-stage TF-IDF result with every intermediate value and the formatted score.
WITH pieces AS (
  SELECT file_name AS doc_id, unnest(string_split_regex(text, '[ \r\n]')) AS piece FROM corpus_files
),
counts AS (
  SELECT term, doc_id, count(*) AS n FROM (SELECT doc_id, replace(piece, '^[a-zA-Z]', '') AS term FROM pieces)
  WHERE regexp_matches(term, '[^\t\n\x0B\f\r \x1C\x1D\x1E\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
  GROUP BY term, doc_id
),
nd AS (SELECT count(*) AS n_docs FROM corpus_files),
scored AS (
  SELECT term, doc_id, n, total, tf, doc_freq, idf, tf * idf AS tfidf FROM (
    SELECT term, doc_id, n, CAST(sum(n) OVER (PARTITION BY term) AS BIGINT) AS total,
           n / sum(n) OVER (PARTITION BY term) AS tf, count(*) OVER (PARTITION BY term) AS doc_freq,
           log10((SELECT n_docs FROM nd) / count(*) OVER (PARTITION BY term)) AS idf
    FROM counts)
)
SELECT term, doc_id, n, total, tf, doc_freq, idf, tfidf, CASE WHEN s = '' THEN '0' ELSE s END AS score
FROM (SELECT *, rtrim(rtrim(format('{:,.12f}', tfidf), '0'), '.') AS s FROM scored)
