-- Per client IP of the raw CDN log: its requests and its busiest 60 seconds.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         epoch(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) AS s
  FROM cdn_lines),
bursts AS (
  SELECT ip, s, count(*) OVER (PARTITION BY ip ORDER BY s RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
  FROM lines WHERE ip IS NOT NULL AND s IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY ip) AS requests, row_number() OVER (PARTITION BY ip ORDER BY n DESC, s) AS r FROM bursts)
SELECT ip, requests, n AS peak_requests, make_timestamp(CAST(s * 1000000 AS BIGINT)) AS peak_start FROM ranked WHERE r = 1
