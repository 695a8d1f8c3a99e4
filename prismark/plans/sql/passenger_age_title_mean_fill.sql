-- Null ages take the rounded-up mean age of their grouped title (grouping A).
WITH t AS (
  SELECT passenger_id, age,
    CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.')
         THEN nullif(regexp_replace(regexp_extract(name, '^[^,]*,([^.]*)\.', 1), '^\s+|\s+$', '', 'g'), '') END AS title
  FROM passengers),
g AS (SELECT passenger_id, age,
  CASE lower(title) WHEN 'master' THEN 'Master' WHEN 'miss' THEN 'Miss' WHEN 'mlle' THEN 'Miss' WHEN 'mme' THEN 'Miss'
    WHEN 'ms' THEN 'Miss' WHEN 'mr' THEN 'Mr' WHEN 'dr' THEN 'Mr' WHEN 'major' THEN 'Mr' WHEN 'capt' THEN 'Mr'
    WHEN 'sir' THEN 'Mr' WHEN 'don' THEN 'Mr' WHEN 'dona' THEN 'Mr' WHEN 'mrs' THEN 'Mrs' WHEN 'lady' THEN 'Mrs'
    WHEN 'countess' THEN 'Mrs' WHEN 'the countess' THEN 'Mrs' ELSE 'Other' END AS grp FROM t),
m AS (SELECT grp, ceil(avg(age)) AS f FROM g GROUP BY grp),
o AS (SELECT ceil(avg(age)) AS f FROM g)
SELECT g.passenger_id, g.grp, coalesce(g.age, m.f, o.f) AS age FROM g LEFT JOIN m USING (grp), o
