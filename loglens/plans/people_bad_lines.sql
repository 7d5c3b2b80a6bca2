-- People export lines that are not a complete, valid person record.
WITH s AS (SELECT source_file, value, string_split(value, ' ') AS p FROM people_lines),
checked AS (
  SELECT source_file, value AS line,
         CASE WHEN len(p) <> 3 THEN 'fields'
              WHEN (CASE WHEN regexp_matches(p[1], '^-?[0-9]+$') THEN TRY_CAST(p[1] AS INTEGER) END) IS NULL THEN 'id'
              WHEN p[2] = '' THEN 'name'
              WHEN (CASE WHEN regexp_matches(p[3], '^-?[0-9]+$') THEN TRY_CAST(p[3] AS INTEGER) END) IS NULL OR (CASE WHEN regexp_matches(p[3], '^-?[0-9]+$') THEN TRY_CAST(p[3] AS INTEGER) END) NOT BETWEEN 0 AND 150 THEN 'age'
         END AS reason
  FROM s)
SELECT source_file, line, reason FROM checked WHERE reason IS NOT NULL
