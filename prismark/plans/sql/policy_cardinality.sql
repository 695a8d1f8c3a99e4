WITH d AS (SELECT DISTINCT * FROM policies),
cols AS (
  SELECT column_name AS "column" FROM information_schema.columns
  WHERE table_name = 'policies' AND column_name LIKE 'ps_%' AND data_type = 'INTEGER' AND column_name NOT LIKE '%_bin'
),
dist AS (
  SELECT "column", count(DISTINCT v) AS n
  FROM (UNPIVOT (SELECT COLUMNS(lambda c: c LIKE 'ps_%' AND c NOT LIKE '%_bin') FROM d) ON COLUMNS(*) INTO NAME "column" VALUE v)
  WHERE v <> -1 GROUP BY 1
),
per AS (SELECT c."column", coalesce(n, 0) AS "distinct" FROM cols c LEFT JOIN dist USING ("column"))
SELECT "column", "distinct", count(*) OVER (PARTITION BY "distinct") AS n_same FROM per
