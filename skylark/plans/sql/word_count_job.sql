-- Occurrences of every whitespace token over all corpus files.
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_files) GROUP BY word
