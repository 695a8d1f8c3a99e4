-- Every claim, and the k non-claims lowest by a seeded hash.
WITH d AS (SELECT DISTINCT id, target FROM policies WHERE target IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE target = 1) AS n1, count(*) FILTER (WHERE target = 0) AS n0 FROM d),
neg AS (SELECT id, target, row_number() OVER (ORDER BY ((('0x' || substr(md5('policy-undersample:' || id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0, id) - 1 AS rk FROM d WHERE target = 0)
SELECT id, target FROM d WHERE target = 1
UNION ALL
SELECT id, target FROM neg, c WHERE rk < least(n0, floor(0.9 * n1 / 0.1))
