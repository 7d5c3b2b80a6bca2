-- The 10 busiest client addresses of the CDN CSV export.
SELECT ip, count(*) AS hits
FROM (SELECT trim(_c1) AS ip FROM cdn_records WHERE coalesce(trim(_c0) <> 'req_id', true))
WHERE ip IS NOT NULL AND ip NOT IN ('', '-')
GROUP BY ip ORDER BY hits DESC, ip ASC LIMIT 10
