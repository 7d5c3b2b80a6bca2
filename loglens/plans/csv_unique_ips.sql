-- Distinct client addresses of the CDN CSV export.
SELECT count(DISTINCT ip) AS unique_ips
FROM (SELECT trim(_c1) AS ip FROM cdn_records WHERE coalesce(trim(_c0) <> 'req_id', true))
WHERE ip IS NOT NULL AND ip NOT IN ('', '-')
