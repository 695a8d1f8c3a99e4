-- Quartiles, whiskers and outlier count of age per class.
WITH l AS (SELECT pclass, age FROM passengers WHERE age IS NOT NULL),
q AS (SELECT pclass, count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM l GROUP BY pclass),
w AS (SELECT q.pclass, min(age) FILTER (WHERE age >= q1 - 1.5 * (q3 - q1)) AS low,
             max(age) FILTER (WHERE age <= q3 + 1.5 * (q3 - q1)) AS high FROM l JOIN q USING (pclass) GROUP BY q.pclass)
SELECT q.pclass, q.n, q.q1, q.median, q.q3, w.low, w.high,
  (SELECT count(*) FROM l WHERE l.pclass IS NOT DISTINCT FROM q.pclass AND (l.age < w.low OR l.age > w.high)) AS outliers
FROM q JOIN w ON q.pclass IS NOT DISTINCT FROM w.pclass
