-- Zero-filled counts of (sex, survived) by class with 'All' margins.
WITH l AS (SELECT sex, survived, pclass::VARCHAR AS pclass FROM passengers WHERE survived IS NOT NULL),
rk AS (SELECT DISTINCT sex, survived FROM l UNION ALL SELECT 'All', NULL),
ck AS (SELECT DISTINCT pclass FROM l UNION ALL SELECT 'All'),
cells AS (
  SELECT sex, survived, pclass, count(*) AS n FROM l GROUP BY ALL
  UNION ALL SELECT sex, survived, 'All', count(*) FROM l GROUP BY sex, survived
  UNION ALL SELECT 'All', NULL, pclass, count(*) FROM l GROUP BY pclass
  UNION ALL SELECT 'All', NULL, 'All', count(*) FROM l)
SELECT rk.sex, rk.survived, ck.pclass, coalesce(c.n, 0) AS n
FROM rk CROSS JOIN ck LEFT JOIN cells c
  ON c.sex IS NOT DISTINCT FROM rk.sex AND c.survived IS NOT DISTINCT FROM rk.survived AND c.pclass = ck.pclass
