-- Per 10-minute event-time window, the 10 busiest client IPs.
WITH lines AS (SELECT try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts, NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip FROM cdn_lines),
hits AS (
  SELECT epoch_us(ts) - epoch_us(ts) % 600000000 AS start_us, ip, count(*) AS hits
  FROM lines WHERE ts IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_us ORDER BY hits DESC, ip ASC) AS INTEGER) AS rank FROM hits)
SELECT make_timestamp(start_us) AS window_start, ip, hits, rank FROM ranked WHERE rank <= 10
