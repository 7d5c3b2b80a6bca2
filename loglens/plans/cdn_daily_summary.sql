-- Per day of the raw CDN log: requests, distinct IPs, distinct videos, served bytes.
WITH lines AS (
  SELECT strftime(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 1), ''), '%d/%b/%Y'), '%Y-%m-%d') AS day,
         NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines)
SELECT day, count(*) AS requests, count(DISTINCT ip) AS unique_ips, count(DISTINCT video) AS unique_videos,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS served_bytes
FROM lines WHERE day IS NOT NULL
GROUP BY day ORDER BY day
