-- First and last arrival and total count of every token of the line stream.
WITH tokens AS (SELECT arrived, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines)
SELECT word, make_timestamp(epoch_us(min(arrived))) AS first_seen, make_timestamp(epoch_us(max(arrived))) AS last_seen,
       count(*) AS n
FROM tokens GROUP BY word
