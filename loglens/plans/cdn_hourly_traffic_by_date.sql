-- Served bytes per calendar day and hour of the raw CDN log, as written.
WITH lines AS (
  SELECT strftime(try_strptime(NULLIF(regexp_extract(value, '([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 1), ''), '%d/%b/%Y'), '%Y-%m-%d') AS day,
         NULLIF(regexp_extract(value, '([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines)
SELECT day, hour, CAST(sum(bytes) AS BIGINT) AS bytes, sum(bytes) / 1073741824.0 AS gib
FROM lines WHERE day IS NOT NULL AND hour IS NOT NULL AND bytes IS NOT NULL
GROUP BY day, hour ORDER BY day, hour
