-- Labelled ids ranked by a seeded hash; the rank modulo 5 is the fold.
WITH d AS (SELECT DISTINCT id FROM policies WHERE target IS NOT NULL),
u AS (SELECT id, ((('0x' || substr(md5('policy-kfold:' || id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 AS u FROM d)
SELECT id, ((row_number() OVER (ORDER BY u, id) - 1) % 5)::INT AS fold FROM u
