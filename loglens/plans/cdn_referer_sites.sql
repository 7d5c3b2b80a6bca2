-- Requests and distinct client IPs per referring site of the raw CDN log.
WITH lines AS (
  SELECT NULLIF(lower(regexp_extract(regexp_extract(value, '^[^"]*"[^"]*"[^"]*"([^"]*)"', 1),
                                     '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)', 1)), '') AS site,
         NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip
  FROM cdn_lines)
SELECT site, count(*) AS requests, count(DISTINCT ip) AS unique_ips
FROM lines WHERE site IS NOT NULL GROUP BY site
