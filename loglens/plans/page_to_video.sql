-- Per page: requests, and those followed within 30 minutes by a video request of the same address.
WITH web AS (
  SELECT row_number() OVER () AS n, NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page
  FROM access_lines),
cdn AS (
  SELECT NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip,
         try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM cdn_lines WHERE regexp_matches(value, '[0-9]+\.mp4')),
hits AS (SELECT DISTINCT n FROM web JOIN cdn ON web.ip = cdn.ip AND cdn.ts BETWEEN web.ts AND web.ts + INTERVAL 30 MINUTE)
SELECT page, count(*) AS requests, count(hits.n) AS followed, count(hits.n) / count(*) AS share
FROM web LEFT JOIN hits USING (n) WHERE ip IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL GROUP BY page
