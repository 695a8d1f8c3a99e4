-- Accuracy of 'survives exactly when female' per class and overall.
WITH s AS (SELECT pclass, ((lower(trim(sex)) = 'female')::INT = survived) AS ok FROM passengers WHERE survived IS NOT NULL)
SELECT pclass, count(*) AS rows, count(*) FILTER (WHERE ok) AS correct,
       count(*) FILTER (WHERE ok) / count(*) AS accuracy FROM s WHERE pclass IS NOT NULL GROUP BY pclass
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE ok) / count(*) FROM s
