-- Gaussian kernel density of age per outcome on a shared 50-point grid.
WITH l AS (SELECT survived, age FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL),
r AS (SELECT min(age) AS lo, max(age) AS hi FROM l),
g AS (SELECT survived, count(*) AS n, stddev_samp(age) * power(count(*), -0.2) AS h FROM l GROUP BY survived
      HAVING count(*) >= 2 AND stddev_samp(age) > 0),
grid AS (SELECT g.survived, g.n, g.h, i.i::INT AS i, r.lo + i.i * (r.hi - r.lo) / 49 AS x FROM g, r, range(0, 50) i(i))
SELECT grid.survived, grid.i, grid.x,
  sum(exp(-power((grid.x - l.age) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN l USING (survived) GROUP BY grid.survived, grid.i, grid.x, grid.n, grid.h
