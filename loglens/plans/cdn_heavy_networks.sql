-- Address ranges of the raw CDN log with at least 1% of all requests beside those of smaller ranges listed.
WITH ips AS (
  SELECT ip, string_split(ip, '.') AS o, count(*) AS n
  FROM (SELECT NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip FROM cdn_lines)
  WHERE ip IS NOT NULL GROUP BY ALL),
least AS (SELECT sum(n) AS total FROM ips),
n32 AS (SELECT ip, o, n, n * 100 >= total AS listed FROM ips, least),
n24 AS (
  SELECT o[1:3] AS o, sum(n) AS requests, count(*) AS clients, coalesce(sum(n) FILTER (NOT listed), 0) AS own FROM n32 GROUP BY 1),
n16 AS (
  SELECT o[1:2] AS o, sum(requests) AS requests, sum(clients) AS clients, coalesce(sum(own) FILTER (own * 100 < total), 0) AS own
  FROM n24, least GROUP BY 1),
n8 AS (
  SELECT o[1:1] AS o, sum(requests) AS requests, sum(clients) AS clients, coalesce(sum(own) FILTER (own * 100 < total), 0) AS own
  FROM n16, least GROUP BY 1),
n0 AS (
  SELECT sum(requests) AS requests, sum(clients) AS clients, coalesce(sum(own) FILTER (own * 100 < total), 0) AS own
  FROM n8, least HAVING count(*) > 0)
SELECT ip || '/32' AS network, n AS own_requests, n AS requests, 1 AS clients FROM n32 WHERE listed
UNION ALL SELECT array_to_string(o, '.') || '.0/24', own, requests, clients FROM n24, least WHERE own * 100 >= total
UNION ALL SELECT array_to_string(o, '.') || '.0.0/16', own, requests, clients FROM n16, least WHERE own * 100 >= total
UNION ALL SELECT array_to_string(o, '.') || '.0.0.0/8', own, requests, clients FROM n8, least WHERE own * 100 >= total
UNION ALL SELECT '0.0.0.0/0', own, requests, clients FROM n0
