-- The 10 videos requested by the most distinct client IPs.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video,
         NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip
  FROM cdn_lines)
SELECT video, count(DISTINCT ip) AS unique_ips
FROM lines WHERE video IS NOT NULL AND ip IS NOT NULL
GROUP BY video ORDER BY unique_ips DESC, video ASC LIMIT 10
