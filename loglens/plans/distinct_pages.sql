-- Distinct pages requested in the web access log.
SELECT DISTINCT page FROM (SELECT CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page FROM access_lines) WHERE page IS NOT NULL
