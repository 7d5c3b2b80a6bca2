-- Access log lines of the full format parsed into typed request rows.
WITH g AS (
  SELECT value, log_file,
         regexp_extract(value, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^" ]+) ([^"]*) ([^" ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', ['ip', 'ident', 'usr', 'tm', 'method', 'path', 'proto', 'status', 'size', 'referer', 'agent']) AS f,
         regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^" ]+) ([^"]*) ([^" ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$') AS with_tail
  FROM access_lines WHERE regexp_matches(value, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^" ]+) ([^"]*) ([^" ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$')),
t AS (SELECT *, try_strptime(f.tm, '%d/%b/%Y:%H:%M:%S %z') AS instant FROM g)
SELECT f.ip AS ip, NULLIF(f.usr, '-') AS "user", make_timestamp(epoch_us(instant)) AS ts,
       f.method AS method, f.path AS path, TRY_CAST(f.status AS INTEGER) AS status,
       TRY_CAST(NULLIF(f.size, '-') AS BIGINT) AS bytes,
       CASE WHEN with_tail THEN NULLIF(f.referer, '-') END AS referer,
       CASE WHEN with_tail THEN NULLIF(f.agent, '-') END AS agent,
       log_file
FROM t WHERE instant IS NOT NULL
