-- Served bytes per hour of day of the raw CDN log, in bytes and GiB.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines)
SELECT hour, CAST(sum(bytes) AS BIGINT) AS bytes, sum(bytes) / 1073741824.0 AS gib
FROM lines WHERE hour IS NOT NULL AND bytes IS NOT NULL
GROUP BY hour ORDER BY hour
