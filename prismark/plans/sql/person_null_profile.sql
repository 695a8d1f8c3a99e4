WITH d AS (SELECT DISTINCT * FROM persons),
s AS (SELECT (COLUMNS(*) IS NULL)::INT FROM d),
n AS (SELECT "column", sum(v) AS nulls FROM (UNPIVOT s ON COLUMNS(*) INTO NAME "column" VALUE v) GROUP BY 1)
SELECT "column", nulls, nulls / (SELECT count(*) FROM d) AS share, nulls > 0 AS any_null FROM n
