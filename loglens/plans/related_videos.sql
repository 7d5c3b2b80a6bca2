-- For every video, the 10 others that share the largest part of their viewers with it.
WITH views AS (
  SELECT DISTINCT NULLIF(regexp_extract(value, '[0-9]+\.mp4', 0), '') AS video,
         NULLIF(regexp_extract(value, '(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])', 0), '') AS ip
  FROM cdn_lines),
v AS (SELECT *, count(*) OVER (PARTITION BY video) AS viewers FROM views WHERE video IS NOT NULL AND ip IS NOT NULL),
pairs AS (
  SELECT a.video, b.video AS related_video, count(*) AS shared_viewers, count(*) / (any_value(a.viewers) + any_value(b.viewers) - count(*)) AS similarity
  FROM v a JOIN v b ON a.ip = b.ip AND a.video <> b.video GROUP BY a.video, b.video),
ranked AS (SELECT *, row_number() OVER (PARTITION BY video ORDER BY similarity DESC, related_video) AS rank FROM pairs)
SELECT video, related_video, shared_viewers, similarity, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
