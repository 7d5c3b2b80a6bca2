-- Distinct client IPv4 addresses of the raw CDN log.
SELECT count(DISTINCT NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '')) AS unique_ips
FROM cdn_lines
