-- The 10 most frequent tokens of all text lines.
WITH counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) GROUP BY word)
SELECT word, n, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, word ASC) AS rank FROM counts) WHERE rank <= 10
