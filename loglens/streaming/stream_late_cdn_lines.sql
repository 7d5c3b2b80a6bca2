-- Raw CDN log lines written more than an hour before the hour of their log file.
WITH lines AS (
  SELECT log_file, value AS line, try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         try_strptime(regexp_extract(log_file, 'access-([0-9]{10})', 1) || ' +0800', '%Y%m%d%H %z') AS file_hour
  FROM cdn_lines)
SELECT log_file, line, make_timestamp(epoch_us(ts)) AS event_time,
       CAST(epoch(file_hour) - epoch(ts) AS BIGINT) AS lag_seconds
FROM lines WHERE ts IS NOT NULL AND file_hour IS NOT NULL AND epoch(file_hour) - epoch(ts) > 3600
