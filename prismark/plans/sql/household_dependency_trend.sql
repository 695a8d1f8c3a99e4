WITH d AS (SELECT DISTINCT * FROM persons WHERE parentesco1 = 1 AND target IS NOT NULL),
x AS (
  SELECT target::DOUBLE AS y,
    CASE WHEN lower(trim(dependency)) = 'yes' THEN 1.0 WHEN lower(trim(dependency)) = 'no' THEN 0.0
         ELSE TRY_CAST(trim(dependency) AS DOUBLE) END AS dependency,
    CASE WHEN tamviv <> 0 THEN rooms / tamviv END AS rooms_per_capita
  FROM d
),
l AS (UNPIVOT x ON dependency, rooms_per_capita INTO NAME x VALUE v)
SELECT x, regr_count(y, v) AS n,
  CASE WHEN regr_sxx(y, v) > 0 THEN regr_slope(y, v) END AS slope,
  CASE WHEN regr_sxx(y, v) > 0 THEN regr_intercept(y, v) END AS intercept
FROM l GROUP BY 1
