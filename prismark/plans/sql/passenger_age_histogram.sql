-- Twenty-bin equal-width age histogram per outcome, empty bins included.
WITH l AS (SELECT survived, age FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL),
g AS (SELECT survived, min(age) AS lo, max(age) AS hi, count(*) AS rows FROM l GROUP BY survived),
b AS (SELECT l.survived, CASE WHEN g.hi = g.lo THEN 0 ELSE least(floor((l.age - g.lo) / ((g.hi - g.lo) / 20)), 19) END AS bin
      FROM l JOIN g USING (survived)),
c AS (SELECT survived, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.survived, r.bin::INT AS bin, g.lo + r.bin * (g.hi - g.lo) / 20 AS lo, g.lo + (r.bin + 1) * (g.hi - g.lo) / 20 AS hi,
  coalesce(c.n, 0) AS n,
  CASE WHEN g.hi > g.lo THEN coalesce(c.n, 0) / (g.rows * (g.hi - g.lo) / 20) END AS density
FROM g CROSS JOIN range(0, 20) r(bin) LEFT JOIN c ON c.survived = g.survived AND c.bin = r.bin
