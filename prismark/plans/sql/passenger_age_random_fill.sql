-- Null ages become seeded whole numbers in [int(mean - std), int(mean + std)); all ages truncated.
WITH s AS (SELECT avg(age) AS m, stddev_samp(age) AS sd FROM passengers WHERE survived IS NOT NULL),
b AS (SELECT trunc(m - sd)::BIGINT AS lo, trunc(m + sd)::BIGINT AS hi FROM s),
u AS (SELECT passenger_id, age,
        ((('0x' || substr(md5('age-random-fill:' || passenger_id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5)
          / 4503599627370496.0 AS u FROM passengers)
SELECT passenger_id,
  coalesce(trunc(age)::INT, (lo + CASE WHEN hi > lo THEN floor(u * (hi - lo)) ELSE 0 END)::INT) AS age
FROM u, b
