WITH d AS (SELECT DISTINCT * FROM policies),
s AS (
  SELECT "column", var_pop(CASE WHEN v <> -1 THEN v END) AS variance
  FROM (UNPIVOT (SELECT COLUMNS('^ps_')::DOUBLE FROM d) ON COLUMNS(*) INTO NAME "column" VALUE v)
  GROUP BY 1
)
SELECT "column", variance, coalesce(variance > 0.01, false) AS kept FROM s
