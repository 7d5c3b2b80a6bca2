-- Requests, served bytes and request share per hour of day and cache result of the raw CDN log.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         NULLIF(regexp_extract(value, '^[^ ]+ ([A-Z]+) [0-9]+ \[', 1), '') AS cache,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines),
counts AS (
  SELECT hour, cache, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS served_bytes
  FROM lines WHERE hour IS NOT NULL AND cache IS NOT NULL GROUP BY hour, cache)
SELECT hour, cache, requests, served_bytes, requests / sum(requests) OVER (PARTITION BY hour) AS request_share
FROM counts ORDER BY hour, cache
