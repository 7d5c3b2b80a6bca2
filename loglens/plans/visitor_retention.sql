-- Per first day of the web access log's clients: how many return on each later day.
WITH lines AS (
  SELECT DISTINCT NULLIF(regexp_extract(value, '^([^ ]+)', 1), '') AS client,
         CAST(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):[0-9]{2}:[0-9]{2}:[0-9]{2}', 1), ''), '%d/%b/%Y') AS DATE) AS day
  FROM access_lines),
seen AS (SELECT *, min(day) OVER (PARTITION BY client) AS first_day FROM lines WHERE client IS NOT NULL AND day IS NOT NULL),
firsts AS (SELECT first_day, count(DISTINCT client) AS total FROM seen GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients, count(*) / max(total) AS share
FROM seen JOIN firsts USING (first_day) GROUP BY first_day, day
