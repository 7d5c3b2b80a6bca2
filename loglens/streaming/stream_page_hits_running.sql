-- Hits per page over the whole access log stream.
SELECT page, count(*) AS hits FROM (SELECT CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page FROM access_lines) WHERE page IS NOT NULL GROUP BY page
