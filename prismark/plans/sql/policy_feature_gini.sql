WITH d AS (SELECT DISTINCT * FROM policies WHERE target IS NOT NULL),
long AS (UNPIVOT (SELECT target, COLUMNS('^ps_')::DOUBLE FROM d) ON COLUMNS(* EXCLUDE (target)) INTO NAME "column" VALUE v),
per AS (
  SELECT "column", v, count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target = 0) AS q FROM long GROUP BY 1, 2
),
run AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY "column" ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM per
),
g AS (SELECT "column", sum(p * (above + q * 0.5)) AS dd, sum(p) AS pp, sum(q) AS nn FROM run GROUP BY 1)
SELECT "column", CASE WHEN pp > 0 AND nn > 0 THEN 1 - 2 * dd / (pp::DOUBLE * nn) END AS gini FROM g
