WITH d AS (
  SELECT DISTINCT ON (id) * FROM policies
), long AS (
  SELECT target IS NOT NULL AS known, "column", value
  FROM (SELECT id, target, COLUMNS('^ps_')::DOUBLE FROM d) UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS('^ps_')))
), marked AS (
  SELECT known, "column", CASE WHEN value <> -1 AND NOT isnan(value) THEN value END AS value FROM long
), totals AS (
  SELECT "column", avg((value IS NULL)::INT) FILTER (WHERE known) AS missing_labelled,
         avg((value IS NULL)::INT) FILTER (WHERE NOT known) AS missing_unlabelled,
         count(value) FILTER (WHERE known) AS nl, count(value) FILTER (WHERE NOT known) AS nu
  FROM marked GROUP BY "column"
), gaps AS (
  SELECT "column", value, count(*) FILTER (WHERE known) / nl::DOUBLE - count(*) FILTER (WHERE NOT known) / nu::DOUBLE AS gap
  FROM marked JOIN totals USING ("column") WHERE value IS NOT NULL AND nl > 0 AND nu > 0 GROUP BY "column", value, nl, nu
), sums AS (
  SELECT "column", gap, sum(gap) OVER (PARTITION BY "column" ORDER BY value) AS running FROM gaps
), distances AS (
  SELECT "column", CASE WHEN "column" LIKE '%\_cat' ESCAPE '\' THEN sum(abs(gap)) / 2 ELSE max(abs(running)) END AS distance FROM sums GROUP BY "column"
)
SELECT "column", missing_labelled, missing_unlabelled, distance FROM totals LEFT JOIN distances USING ("column")
