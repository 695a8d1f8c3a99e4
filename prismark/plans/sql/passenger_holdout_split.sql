-- Exactly ceil(0.3 n) labelled passengers, the lowest by a seeded hash, are 'test'.
WITH l AS (SELECT passenger_id,
             ((('0x' || substr(md5('passenger-holdout:' || passenger_id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5)
               / 4503599627370496.0 AS u
           FROM passengers WHERE survived IS NOT NULL),
r AS (SELECT passenger_id, row_number() OVER (ORDER BY u, passenger_id) - 1 AS rk, count(*) OVER () AS n FROM l)
SELECT passenger_id, CASE WHEN rk < ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM r
