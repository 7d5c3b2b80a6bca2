-- Collector events whose body is empty or not well-formed UTF-8.
WITH checked AS (
  SELECT make_timestamp(epoch_us(received)) AS received, collector, body,
         CASE WHEN octet_length(body) = 0 THEN 'empty' WHEN try(decode(body)) IS NULL THEN 'bad_utf8' END AS reason
  FROM event_bodies)
SELECT * FROM checked WHERE reason IS NOT NULL
