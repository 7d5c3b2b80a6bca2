-- Requests and served bytes per hour of day and response status of the raw CDN log.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         NULLIF(regexp_extract(value, '"[^"]*" ([0-9]{3})', 1), '') AS status,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines)
SELECT hour, status, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS served_bytes
FROM lines WHERE hour IS NOT NULL AND status IS NOT NULL
GROUP BY hour, status ORDER BY hour, status
