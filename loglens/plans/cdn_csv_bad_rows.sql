-- CDN CSV export rows unusable for traffic reports, with the first failing check.
WITH checked AS (
  SELECT *,
    CASE WHEN trim(_c0) = 'req_id' THEN 'header'
         WHEN _c1 IS NULL OR trim(_c1) IN ('', '-') THEN 'no_ip'
         WHEN NOT coalesce(regexp_matches(trim(_c4), '^[0-9]+(?:\.[0-9]+)?$'), false) THEN 'bad_time'
         WHEN NOT coalesce(regexp_matches(trim(_c7), '^[0-9]{3}$'), false) THEN 'bad_status'
         WHEN NOT coalesce(regexp_matches(trim(_c8), '^[0-9]+$') OR (trim(_c8) = '-' AND trim(_c7) = '304'), false) THEN 'bad_bytes'
    END AS reason
  FROM cdn_records)
SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, reason FROM checked WHERE reason IS NOT NULL
