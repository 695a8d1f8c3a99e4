WITH d AS (SELECT DISTINCT * FROM persons WHERE parentesco1 = 1 AND target IS NOT NULL),
w AS (
  SELECT target,
    (CASE WHEN epared1 >= epared2 AND epared1 >= epared3 THEN 0 WHEN epared2 >= epared3 THEN 1 ELSE 2 END
   + CASE WHEN etecho1 >= etecho2 AND etecho1 >= etecho3 THEN 0 WHEN etecho2 >= etecho3 THEN 1 ELSE 2 END
   + CASE WHEN eviv1 >= eviv2 AND eviv1 >= eviv3 THEN 0 WHEN eviv2 >= eviv3 THEN 1 ELSE 2 END)::INT AS wrf
  FROM d
),
c AS (SELECT wrf, target, count(*) AS n FROM w GROUP BY 1, 2)
SELECT wrf, target, n, n / sum(n) OVER (PARTITION BY wrf) AS share FROM c
