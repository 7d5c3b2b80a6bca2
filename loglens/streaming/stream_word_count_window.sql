-- Words over 30-second windows of arrival time that start every 10 seconds.
WITH tokens AS (SELECT epoch_us(arrived) AS us, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines),
placed AS (SELECT us - us % 10000000 - k * 10000000 AS start_us, word FROM tokens, range(3) AS r(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end, word, count(*) AS n
FROM placed GROUP BY start_us, word
