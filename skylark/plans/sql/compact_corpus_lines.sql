-- The multiset of all corpus lines.
SELECT line FROM (SELECT file_name, CAST(unnest(generate_series(1, len(ls))) AS INTEGER) AS line_no, unnest(ls) AS line
FROM (SELECT file_name,
             CASE WHEN text = '' THEN []::VARCHAR[]
                  ELSE string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS ls
      FROM corpus_files))
