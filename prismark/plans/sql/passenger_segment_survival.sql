-- Rows, labelled rows, mean group-median-filled age and survival rate per class and fare quartile.
WITH g AS (SELECT sibsp, parch, pclass, median(age) AS gm FROM passengers GROUP BY ALL),
o AS (SELECT median(age) AS om FROM passengers),
f AS (SELECT p.*, coalesce(p.age, g.gm, o.om) AS age_f FROM passengers p LEFT JOIN g USING (sibsp, parch, pclass), o),
e AS (SELECT list_sort(list_distinct(quantile_cont(fare, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e FROM passengers),
b AS (SELECT f.*, CASE WHEN len(e.e) <= 2 THEN 0 ELSE len(list_filter(e.e[2:len(e.e) - 1], lambda x: f.fare > x)) END AS fare_bin
      FROM f, e WHERE f.fare IS NOT NULL)
SELECT pclass, fare_bin, count(*) AS rows, count(survived) AS labelled, avg(age_f) AS mean_age,
       avg(survived::DOUBLE) AS rate
FROM b GROUP BY pclass, fare_bin
