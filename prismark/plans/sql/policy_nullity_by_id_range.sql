WITH d AS (SELECT DISTINCT * FROM policies),
b AS (
  SELECT floor(20 * (id - (SELECT min(id) FROM d)) / ((SELECT max(id) FROM d) - (SELECT min(id) FROM d) + 1))::INT AS bucket, *
  FROM d
),
long AS (UNPIVOT (SELECT bucket, COLUMNS('^ps_')::DOUBLE FROM b) ON COLUMNS(* EXCLUDE (bucket)) INTO NAME "column" VALUE v),
holders AS (SELECT DISTINCT "column" FROM long WHERE v = -1)
SELECT bucket, "column", count(*) AS rows, count(*) FILTER (WHERE v = -1) AS missing,
       count(*) FILTER (WHERE v = -1) / count(*) AS share
FROM long WHERE "column" IN (SELECT "column" FROM holders)
GROUP BY 1, 2
