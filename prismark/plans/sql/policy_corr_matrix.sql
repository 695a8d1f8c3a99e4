WITH d AS (SELECT DISTINCT * FROM policies),
long AS (
  SELECT id, "column", CASE WHEN v <> -1 THEN v END AS v
  FROM (UNPIVOT (SELECT id, ps_reg_01, ps_reg_02, ps_reg_03, ps_car_12, ps_car_13, ps_car_14, ps_car_15, ps_calc_01, ps_calc_02 FROM d)
        ON COLUMNS(* EXCLUDE (id)) INTO NAME "column" VALUE v)
),
pairs AS (
  SELECT x."column" AS a, y."column" AS b, x.v AS xv, y.v AS yv
  FROM long x JOIN long y ON x.id = y.id
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL
),
agg AS (
  SELECT a, b, count(*) AS n, regr_sxx(yv, xv) AS sxx, regr_syy(yv, xv) AS syy, regr_sxy(yv, xv) AS sxy FROM pairs GROUP BY 1, 2
),
names AS (SELECT DISTINCT "column" FROM long)
SELECT p.a, p.b, coalesce(n, 0) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
FROM (SELECT x."column" AS a, y."column" AS b FROM names x, names y) p LEFT JOIN agg USING (a, b)
