-- Raw CDN log lines lacking a client IP, a time stamp or a request status.
WITH checked AS (
  SELECT log_file, value AS line,
         CASE WHEN NOT regexp_matches(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])') THEN 'no_ip'
              WHEN NOT regexp_matches(value, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'no_time'
              WHEN NOT regexp_matches(value, '"[^"]*" [0-9]{3}') THEN 'no_status'
         END AS reason
  FROM cdn_lines)
SELECT log_file, line, reason FROM checked WHERE reason IS NOT NULL
