WITH d AS (SELECT DISTINCT * FROM policies),
s AS (
  SELECT "column", count(*) FILTER (WHERE v = -1) / (SELECT count(*) FROM d) AS share
  FROM (UNPIVOT (SELECT COLUMNS('^ps_') FROM d) ON COLUMNS(*) INTO NAME "column" VALUE v)
  GROUP BY 1
)
SELECT "column", share, share > 0.4 AS dropped FROM s
