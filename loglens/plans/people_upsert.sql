-- One row per person id from its newest export (greatest age, then name, within a file).
WITH s AS (SELECT source_file, string_split(value, ' ') AS p FROM people_lines),
t AS (SELECT CASE WHEN regexp_matches(p[1], '^-?[0-9]+$') THEN TRY_CAST(p[1] AS INTEGER) END AS "personID", p[2] AS "personName", CASE WHEN regexp_matches(p[3], '^-?[0-9]+$') THEN TRY_CAST(p[3] AS INTEGER) END AS "personAge", source_file FROM s),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "personID"
                               ORDER BY source_file DESC, "personAge" DESC NULLS LAST, "personName" DESC NULLS LAST) AS r
  FROM t WHERE "personID" IS NOT NULL)
SELECT "personID", "personName", "personAge", source_file FROM ranked WHERE r = 1
