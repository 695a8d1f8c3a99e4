-- Null ages take the median of their (sibsp, parch, pclass) group, else the overall median.
WITH g AS (SELECT sibsp, parch, pclass, median(age) AS gm FROM passengers GROUP BY ALL),
o AS (SELECT median(age) AS om FROM passengers)
SELECT p.passenger_id, coalesce(p.age, g.gm, o.om) AS age, p.age IS NULL AS filled
FROM passengers p LEFT JOIN g USING (sibsp, parch, pclass), o
