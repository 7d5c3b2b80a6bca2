-- The 10 busiest client IPs of the raw CDN log.
WITH lines AS (SELECT NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip FROM cdn_lines)
SELECT ip, count(*) AS hits
FROM lines WHERE ip IS NOT NULL
GROUP BY ip ORDER BY hits DESC, ip ASC LIMIT 10
