-- Epoch seconds of every CSV export row and its hour of day in UTC.
WITH rows AS (
  SELECT _c0 AS req_id, TRY_CAST(NULLIF(regexp_extract(trim(_c4), '^([0-9]+)(?:\.[0-9]+)?$', 1), '') AS BIGINT) AS epoch
  FROM cdn_records)
SELECT req_id, epoch, CASE WHEN epoch IS NOT NULL THEN lpad(CAST((epoch % 86400) // 3600 AS VARCHAR), 2, '0') END AS hour
FROM rows
