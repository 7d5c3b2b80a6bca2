-- Response bytes per hour of day (UTC) of the CDN CSV export, any status.
WITH rows AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(trim(_c4), '^([0-9]+)(?:\.[0-9]+)?$', 1), '') AS BIGINT) AS epoch,
         CASE WHEN regexp_matches(trim(_c8), '^[0-9]+$') THEN TRY_CAST(trim(_c8) AS BIGINT) END AS bytes
  FROM cdn_records WHERE coalesce(trim(_c0) <> 'req_id', true))
SELECT lpad(CAST((epoch % 86400) // 3600 AS VARCHAR), 2, '0') AS hour,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(bytes) // 1073741824 AS BIGINT) AS gib
FROM rows WHERE epoch IS NOT NULL AND bytes IS NOT NULL
GROUP BY 1 ORDER BY 1
