-- Per edge server and cache size in videos: how many requests of the raw CDN log find their video among the last ones.
WITH requests AS (
  SELECT split_part(log_file, '/', 1) AS edge, NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video,
         epoch(try_strptime(NULLIF(regexp_extract(value, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) AS s
  FROM cdn_lines),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY edge ORDER BY s, video) AS place FROM requests
  WHERE video IS NOT NULL AND s IS NOT NULL),
linked AS (SELECT *, lag(place) OVER (PARTITION BY edge, video ORDER BY place) AS before FROM numbered),
distances AS (
  SELECT a.edge, a.place, count(DISTINCT b.video) AS others
  FROM linked a LEFT JOIN linked b ON b.edge IS NOT DISTINCT FROM a.edge AND b.place > a.before AND b.place < a.place
  WHERE a.before IS NOT NULL GROUP BY ALL),
edges AS (SELECT edge, count(*) AS requests, count(DISTINCT video) AS videos FROM numbered GROUP BY edge),
sizes AS (
  SELECT *, CAST(pow(2, i) AS BIGINT) AS size
  FROM (SELECT *, unnest(range(CAST(ceil(log2(videos)) AS BIGINT) + 1)) AS i FROM edges))
SELECT s.edge, size AS cache_videos, requests, count(others) AS hits, count(others) / requests AS hit_share
FROM sizes s LEFT JOIN distances d ON d.edge IS NOT DISTINCT FROM s.edge AND others < size
GROUP BY s.edge, size, requests
