-- Client sessions of the web access log split by more than 30 minutes of inactivity.
WITH r AS (
  SELECT NULLIF(regexp_extract(value, '^([^ ]+)', 1), '') AS client,
         try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page
  FROM access_lines),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM r WHERE client IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY ts)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY client ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT client, make_timestamp(epoch_us(min(ts))) AS session_start, make_timestamp(epoch_us(max(ts))) AS session_end,
       count(*) AS requests, count(DISTINCT page) AS pages
FROM s GROUP BY client, sid
