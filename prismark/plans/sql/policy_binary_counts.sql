WITH d AS (SELECT DISTINCT * FROM policies)
SELECT "column", count(*) FILTER (WHERE v = 0) AS zeros, count(*) FILTER (WHERE v = 1) AS ones,
       count(*) FILTER (WHERE v IS NULL OR v NOT IN (0, 1)) AS other
FROM (UNPIVOT (SELECT COLUMNS('_bin$') FROM d) ON COLUMNS(*) INTO NAME "column" VALUE v)
GROUP BY 1
