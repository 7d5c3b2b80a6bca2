-- Moves between pages in sessions split by more than 30 minutes of inactivity; NULL is outside.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '^([^ ]+)', 1), '') AS client,
         epoch_us(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) AS ts,
         CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page
  FROM access_lines),
steps AS (
  SELECT page, ts, lag(ts) OVER w AS before, lead(ts) OVER w AS after, lead(page) OVER w AS next_page
  FROM lines WHERE client IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY ts, page)),
moves AS (
  SELECT page AS from_page, CASE WHEN after - ts <= 1800000000 THEN next_page END AS to_page FROM steps
  UNION ALL SELECT NULL, page FROM steps WHERE before IS NULL OR ts - before > 1800000000)
SELECT from_page, to_page, count(*) AS moves FROM moves GROUP BY from_page, to_page
