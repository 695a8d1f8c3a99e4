-- Survival rate among labelled passengers younger than t, t = 1..79.
WITH l AS (SELECT age, survived FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL)
SELECT t::INT AS t, count(l.age) AS rows, avg(l.survived::DOUBLE) AS rate
FROM range(1, 80) r(t) LEFT JOIN l ON l.age < r.t GROUP BY t
