-- count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH l AS (
  UNPIVOT (SELECT pclass::DOUBLE AS pclass, age, sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch, fare,
                  survived::DOUBLE AS survived FROM passengers)
  ON pclass, age, sibsp, parch, fare, survived INTO NAME "column" VALUE v),
names AS (SELECT unnest(['pclass', 'age', 'sibsp', 'parch', 'fare', 'survived']) AS "column"),
s AS (SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
      FROM l GROUP BY "column")
SELECT n."column", coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM names n LEFT JOIN s USING ("column")
