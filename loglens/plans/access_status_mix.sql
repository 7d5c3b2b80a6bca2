-- Requests per hour of day and status class of the web access log.
WITH lines AS (
  SELECT NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         NULLIF(regexp_extract(value, '^[^"]*"[^"]*" ([0-9])[0-9]{2} ', 1), '') || 'xx' AS status_class
  FROM access_lines)
SELECT hour, status_class, count(*) AS requests
FROM lines WHERE hour IS NOT NULL AND status_class IS NOT NULL
GROUP BY hour, status_class ORDER BY hour, status_class
