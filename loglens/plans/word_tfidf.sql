-- tf-idf of every non-empty token in every landed file.
WITH tokens AS (SELECT source_file, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines),
tf AS (SELECT source_file, word, count(*) AS tf FROM tokens WHERE word <> '' GROUP BY source_file, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
m AS (SELECT count(DISTINCT source_file) AS docs FROM text_lines)
SELECT source_file, word, tf, df, tf * ln((docs + 1.0) / (df + 1.0)) AS tfidf
FROM tf JOIN df USING (word), m
