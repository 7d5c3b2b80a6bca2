-- The CDN CSV export with named, typed columns; header copies dropped.
WITH t AS (
  SELECT NULLIF(trim(_c0), '') AS c0, NULLIF(trim(_c1), '') AS c1, NULLIF(trim(_c2), '') AS c2,
         trim(_c3) AS c3, trim(_c4) AS c4, NULLIF(trim(_c5), '') AS c5, NULLIF(trim(_c6), '') AS c6,
         trim(_c7) AS c7, trim(_c8) AS c8, NULLIF(trim(_c9), '') AS c9
  FROM cdn_records WHERE coalesce(trim(_c0) <> 'req_id', true)),
e AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(c4, '^([0-9]+)(?:\.[0-9]+)?$', 1), '') AS BIGINT) AS epoch FROM t)
SELECT c0 AS req_id,
       CASE WHEN c1 <> '-' THEN c1 END AS ip,
       c2 AS cache,
       CASE WHEN regexp_matches(c3, '^[+-]?[0-9]+$') THEN TRY_CAST(c3 AS INTEGER) END AS ms,
       make_timestamp(epoch * 1000000) AS ts,
       c5 AS method, c6 AS url,
       CASE WHEN regexp_matches(c7, '^[+-]?[0-9]+$') THEN TRY_CAST(c7 AS INTEGER) END AS status,
       CASE WHEN regexp_matches(c8, '^[+-]?[0-9]+$') THEN TRY_CAST(c8 AS BIGINT) END AS bytes,
       c9 AS agent
FROM e
