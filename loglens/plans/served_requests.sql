-- Raw CDN log lines of served requests with their size.
SELECT value AS line, log_file,
       TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
FROM cdn_lines
WHERE regexp_matches(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)')
