-- Per day of the web access log, the 3 most requested pages.
WITH lines AS (
  SELECT strftime(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 1), ''), '%d/%b/%Y'), '%Y-%m-%d') AS day,
         CASE WHEN regexp_matches(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"') THEN regexp_extract(substr(regexp_extract(value, '^[^"]*"[^" ]+( [^"]*) [^" ]+"', 1), 2), '[^/]*$', 0) END AS page
  FROM access_lines),
hits AS (SELECT day, page, count(*) AS hits FROM lines WHERE day IS NOT NULL AND page IS NOT NULL GROUP BY day, page),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, page ASC) AS INTEGER) AS rank FROM hits)
SELECT day, page, hits, rank FROM ranked WHERE rank <= 3
