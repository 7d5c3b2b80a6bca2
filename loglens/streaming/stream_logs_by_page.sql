-- Access log lines keyed by their page.
SELECT page, line FROM (SELECT CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page, value AS line FROM access_lines) WHERE page IS NOT NULL
