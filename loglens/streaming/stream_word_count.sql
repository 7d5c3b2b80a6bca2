-- Words per 5-second batch of arrival time.
WITH tokens AS (SELECT epoch_us(arrived) AS us, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines)
SELECT make_timestamp(us - us % 5000000) AS batch_start, word, count(*) AS n
FROM tokens GROUP BY 1, 2
