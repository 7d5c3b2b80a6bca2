-- Every version of every person with the exports from which and until which it held.
WITH s AS (SELECT source_file, string_split(value, ' ') AS p FROM people_lines),
t AS (SELECT CASE WHEN regexp_matches(p[1], '^-?[0-9]+$') THEN TRY_CAST(p[1] AS INTEGER) END AS "personID", p[2] AS "personName", CASE WHEN regexp_matches(p[3], '^-?[0-9]+$') THEN TRY_CAST(p[3] AS INTEGER) END AS "personAge", source_file FROM s),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "personID", source_file
                               ORDER BY "personAge" DESC NULLS LAST, "personName" DESC NULLS LAST) AS r
  FROM t WHERE "personID" IS NOT NULL),
steps AS (
  SELECT *, lag("personName") OVER w AS name_before, lag("personAge") OVER w AS age_before, row_number() OVER w AS nr
  FROM ranked WHERE r = 1 WINDOW w AS (PARTITION BY "personID" ORDER BY source_file)),
starts AS (
  SELECT * FROM steps
  WHERE nr = 1 OR "personName" IS DISTINCT FROM name_before OR "personAge" IS DISTINCT FROM age_before)
SELECT "personID", "personName", "personAge", source_file AS from_file,
       lead(source_file) OVER (PARTITION BY "personID" ORDER BY source_file) AS to_file
FROM starts
