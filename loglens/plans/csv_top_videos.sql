-- The 10 videos of the CDN CSV export with the most distinct client addresses.
WITH rows AS (
  SELECT NULLIF(regexp_extract(_c6, '[0-9]+\.mp4', 0), '') AS video, trim(_c1) AS ip
  FROM cdn_records WHERE coalesce(trim(_c0) <> 'req_id', true))
SELECT video, count(DISTINCT ip) AS unique_ips
FROM rows WHERE video IS NOT NULL AND ip IS NOT NULL AND ip NOT IN ('', '-')
GROUP BY video ORDER BY unique_ips DESC, video ASC LIMIT 10
