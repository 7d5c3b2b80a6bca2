-- Per client IP of the raw CDN log: requests, distinct videos, served bytes.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines)
SELECT ip, count(*) AS requests, count(DISTINCT video) AS videos, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS served_bytes
FROM lines WHERE ip IS NOT NULL
GROUP BY ip
