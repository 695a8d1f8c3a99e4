-- Bias-corrected sample skewness of fare, log fare and age.
WITH v AS (SELECT fare, CASE WHEN fare > 0 THEN ln(fare) ELSE 0 END AS log_fare, age FROM passengers),
l AS (UNPIVOT v ON fare, log_fare, age INTO NAME "column" VALUE x),
m AS (SELECT "column", count(x) AS n, avg(x) AS mu FROM l GROUP BY "column"),
c AS (SELECT l."column", m.n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3
      FROM l JOIN m USING ("column") WHERE x IS NOT NULL GROUP BY l."column", m.n)
SELECT "column", n, CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew FROM c
