-- The round(0.1 n) labelled ids lowest by a seeded hash.
WITH d AS (SELECT DISTINCT id, target, ps_car_13 FROM policies WHERE target IS NOT NULL),
u AS (SELECT *, ((('0x' || substr(md5('policy-sample:' || id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 AS u FROM d),
r AS (SELECT *, row_number() OVER (ORDER BY u, id) - 1 AS rk, count(*) OVER () AS n FROM u)
SELECT id, target, ps_car_13 FROM r WHERE rk < floor(0.1 * n + 0.5)
