-- The 2 most requested pages of the web access log.
WITH pages AS (SELECT CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page FROM access_lines)
SELECT page, count(*) AS hits FROM pages WHERE page IS NOT NULL
GROUP BY page ORDER BY hits DESC, page ASC LIMIT 2
