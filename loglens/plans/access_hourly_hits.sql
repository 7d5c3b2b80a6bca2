-- Requests and bytes per hour of day of the web access log.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         coalesce(TRY_CAST(NULLIF(regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+)(?:\s|$)', 1), '') AS BIGINT), 0) AS bytes
  FROM access_lines)
SELECT hour, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM lines WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
