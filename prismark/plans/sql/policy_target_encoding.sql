WITH d AS (SELECT DISTINCT id, target, ps_car_11_cat FROM policies),
p AS (SELECT avg(target) AS prior FROM d WHERE target IS NOT NULL),
s AS (SELECT ps_car_11_cat AS v, count(*) AS n, avg(target) AS mean FROM d
      WHERE target IS NOT NULL AND ps_car_11_cat <> -1 GROUP BY 1),
e AS (SELECT v, prior * (1 - w) + mean * w AS enc
      FROM (SELECT v, mean, 1 / (1 + exp(-(n - 200) / 10)) AS w FROM s), p)
SELECT id, ps_car_11_cat, coalesce(e.enc, p.prior) AS enc FROM d LEFT JOIN e ON e.v = d.ps_car_11_cat, p
