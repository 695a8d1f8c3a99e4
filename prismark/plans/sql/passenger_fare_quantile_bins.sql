-- Fare quartile bins at interpolated quartiles, repeated edges merged.
WITH q AS (SELECT list_distinct(quantile_cont(fare, [0.0, 0.25, 0.5, 0.75, 1.0])) AS e FROM passengers),
e AS (SELECT list_sort(e) AS e FROM q),
b AS (
  SELECT p.passenger_id, e.e,
    CASE WHEN len(e.e) <= 2 THEN 0 ELSE
      len(list_filter(e.e[2:len(e.e) - 1], lambda x: p.fare > x)) END AS bin
  FROM passengers p, e WHERE p.fare IS NOT NULL)
SELECT passenger_id, bin, e[bin + 1] AS lo, CASE WHEN len(e) = 1 THEN e[1] ELSE e[bin + 2] END AS hi FROM b
