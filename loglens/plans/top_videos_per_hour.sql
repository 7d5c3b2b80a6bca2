-- Per hour of day, the 3 videos with the most distinct client IPs.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video,
         NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         NULLIF(regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour
  FROM cdn_lines),
counts AS (
  SELECT hour, video, count(DISTINCT ip) AS unique_ips
  FROM lines WHERE video IS NOT NULL AND ip IS NOT NULL AND hour IS NOT NULL
  GROUP BY hour, video),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY unique_ips DESC, video ASC) AS INTEGER) AS rank
  FROM counts)
SELECT hour, video, unique_ips, rank FROM ranked WHERE rank <= 3
