-- Requests, served bytes and distinct client IPs per edge server and log day of the raw CDN log.
WITH lines AS (
  SELECT NULLIF(regexp_extract(log_file, '^([^/]+)/access-', 1), '') AS edge,
         CASE WHEN regexp_matches(log_file, 'access-[0-9]{8}')
              THEN regexp_replace(regexp_extract(log_file, 'access-([0-9]{8})', 1), '([0-9]{4})([0-9]{2})([0-9]{2})', '\1-\2-\3')
         END AS day,
         NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines)
SELECT edge, day, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS served_bytes,
       count(DISTINCT ip) AS unique_ips
FROM lines WHERE edge IS NOT NULL AND day IS NOT NULL GROUP BY edge, day
