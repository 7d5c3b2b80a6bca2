-- Requests and bytes per hour of day: raw CDN log against the CSV export (Asia/Shanghai).
WITH log AS (
  SELECT NULLIF(regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines),
log_h AS (SELECT hour, count(*) AS n, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS b FROM log WHERE hour IS NOT NULL GROUP BY hour),
csv AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(trim(_c4), '^([0-9]+)(?:\.[0-9]+)?$', 1), '') AS BIGINT) AS epoch,
         CASE WHEN trim(_c7) IN ('200', '206', '304') AND regexp_matches(trim(_c8), '^[0-9]+$')
              THEN TRY_CAST(trim(_c8) AS BIGINT) END AS bytes
  FROM cdn_records WHERE coalesce(trim(_c0) <> 'req_id', true)),
csv_h AS (
  SELECT strftime(to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai', '%H') AS hour, count(*) AS n,
         CAST(coalesce(sum(bytes), 0) AS BIGINT) AS b
  FROM csv WHERE epoch IS NOT NULL GROUP BY 1)
SELECT coalesce(l.hour, c.hour) AS hour,
       coalesce(l.n, 0) AS log_requests, coalesce(c.n, 0) AS csv_requests,
       coalesce(l.n, 0) - coalesce(c.n, 0) AS diff_requests,
       coalesce(l.b, 0) AS log_bytes, coalesce(c.b, 0) AS csv_bytes
FROM log_h l FULL OUTER JOIN csv_h c ON l.hour = c.hour
ORDER BY 1
