-- Requests per video over 30-minute event-time windows starting every 10 minutes.
WITH lines AS (SELECT try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts, NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video FROM cdn_lines),
placed AS (
  SELECT epoch_us(ts) - epoch_us(ts) % 600000000 - k * 600000000 AS start_us, video
  FROM lines, range(3) AS r(k) WHERE ts IS NOT NULL AND video IS NOT NULL)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 1800000000) AS window_end, video, count(*) AS hits
FROM placed GROUP BY start_us, video
