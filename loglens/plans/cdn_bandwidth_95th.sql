-- Per site and month at +08:00: total, largest and 95th percentile of the five-minute traffic of the raw CDN log.
WITH lines AS (
  SELECT lower(NULLIF(regexp_extract(value, '^[^"]*"[^" ]+ https?://([^/:? "]+)', 1), '')) AS site,
         CAST(floor(epoch(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) / 300) AS BIGINT) AS slot,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(?:200|206|304)\s([0-9]+)(?:\s|$)', 1), '') AS BIGINT) AS bytes
  FROM cdn_lines),
slots AS (
  SELECT site, slot, date_trunc('month', make_timestamp((slot * 300 + 28800) * 1000000)) AS month, sum(bytes) AS bytes
  FROM lines WHERE site IS NOT NULL AND slot IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL),
every AS (  -- all slots of the months, with and without traffic
  SELECT site, month, CAST(epoch(month) AS BIGINT) // 300 - 96 + unnest(range(day(last_day(month)) * 288)) AS slot
  FROM (SELECT DISTINCT site, month FROM slots)),
ranked AS (
  SELECT site, month, coalesce(bytes, 0) AS bytes, count(*) OVER (PARTITION BY site, month) AS n,
         row_number() OVER (PARTITION BY site, month ORDER BY coalesce(bytes, 0)) AS place
  FROM every LEFT JOIN slots USING (site, month, slot))
SELECT site, strftime(month, '%Y-%m') AS month, sum(bytes) AS total_bytes, max(bytes) AS peak_bytes,
       max(bytes) FILTER (place = (95 * n + 99) // 100) AS p95_bytes,
       max(bytes) FILTER (place = (95 * n + 99) // 100) * 8 / 300 / 1000000 AS p95_mbps
FROM ranked GROUP BY site, ranked.month
