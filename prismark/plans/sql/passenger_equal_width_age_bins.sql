-- Five right-closed equal-width bins of age between its min and max.
WITH r AS (SELECT min(age) AS lo, max(age) AS hi FROM passengers),
b AS (
  SELECT p.passenger_id, r.lo, (r.hi - r.lo) / 5 AS w,
    CASE WHEN r.hi = r.lo THEN 0 ELSE
      (p.age > r.lo + 1 * (r.hi - r.lo) / 5)::INT + (p.age > r.lo + 2 * (r.hi - r.lo) / 5)::INT
      + (p.age > r.lo + 3 * (r.hi - r.lo) / 5)::INT + (p.age > r.lo + 4 * (r.hi - r.lo) / 5)::INT END AS bin
  FROM passengers p, r WHERE p.age IS NOT NULL)
SELECT passenger_id, bin, lo + bin * w AS lo, lo + (bin + 1) * w AS hi FROM b
