-- Per client IP of the web log, the CDN log and the event bodies: first and last instant, and its rows in each.
WITH texts AS (  -- bytes that are written as '\xNN' belong to no address or time
  SELECT value AS text, 'web' AS log FROM access_lines
  UNION ALL SELECT value, 'cdn' FROM cdn_lines
  UNION ALL SELECT regexp_replace(CAST(body AS VARCHAR), '\\x[0-9A-F]{2}', '?', 'g'), 'event' FROM event_bodies),
rows AS (
  SELECT log, NULLIF(regexp_extract(text, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         epoch(try_strptime(NULLIF(regexp_extract(text, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) AS s
  FROM texts)
SELECT ip, make_timestamp(CAST(min(s) * 1000000 AS BIGINT)) AS first_seen, make_timestamp(CAST(max(s) * 1000000 AS BIGINT)) AS last_seen,
       count(*) FILTER (log = 'web') AS web_requests, count(*) FILTER (log = 'cdn') AS cdn_requests,
       count(*) FILTER (log = 'event') AS events
FROM rows WHERE ip IS NOT NULL AND s IS NOT NULL GROUP BY ip
