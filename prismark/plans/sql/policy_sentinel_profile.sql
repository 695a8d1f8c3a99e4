WITH d AS (SELECT DISTINCT * FROM policies)
SELECT "column", count(*) FILTER (WHERE v = -1) AS missing,
       count(*) FILTER (WHERE v = -1) / (SELECT count(*) FROM d) AS share
FROM (UNPIVOT (SELECT COLUMNS('^ps_') FROM d) ON COLUMNS(*) INTO NAME "column" VALUE v)
GROUP BY 1 HAVING count(*) FILTER (WHERE v = -1) > 0
