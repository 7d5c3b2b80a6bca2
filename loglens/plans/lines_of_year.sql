-- Raw CDN log lines whose first written time stamp is in 2026.
SELECT value AS line, log_file FROM cdn_lines
WHERE regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 1) = '2026'
