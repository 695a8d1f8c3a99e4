-- Title between the first comma and the next dot, under three groupings.
WITH t AS (
  SELECT passenger_id,
    CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.')
         THEN nullif(regexp_replace(regexp_extract(name, '^[^,]*,([^.]*)\.', 1), '^\s+|\s+$', '', 'g'), '') END AS title
  FROM passengers)
SELECT passenger_id, title,
  CASE lower(title) WHEN 'master' THEN 0 WHEN 'miss' THEN 1 WHEN 'mlle' THEN 1 WHEN 'mme' THEN 1 WHEN 'ms' THEN 1
    WHEN 'mr' THEN 2 WHEN 'dr' THEN 2 WHEN 'major' THEN 2 WHEN 'capt' THEN 2 WHEN 'sir' THEN 2 WHEN 'don' THEN 2
    WHEN 'dona' THEN 2 WHEN 'mrs' THEN 3 WHEN 'lady' THEN 3 WHEN 'countess' THEN 3 WHEN 'the countess' THEN 3
    WHEN 'jonkheer' THEN 4 WHEN 'col' THEN 4 WHEN 'rev' THEN 4 END AS code_a,
  CASE lower(title) WHEN 'master' THEN 0 WHEN 'miss' THEN 1 WHEN 'ms' THEN 1 WHEN 'mme' THEN 1 WHEN 'mlle' THEN 1
    WHEN 'mrs' THEN 1 WHEN 'mr' THEN 2 WHEN 'lady' THEN 3 WHEN 'the countess' THEN 3 WHEN 'countess' THEN 3
    WHEN 'capt' THEN 3 WHEN 'col' THEN 3 WHEN 'don' THEN 3 WHEN 'dr' THEN 3 WHEN 'major' THEN 3 WHEN 'rev' THEN 3
    WHEN 'sir' THEN 3 WHEN 'jonkheer' THEN 3 WHEN 'dona' THEN 3 END AS code_b,
  CASE lower(title) WHEN 'mr' THEN 1 WHEN 'miss' THEN 2 WHEN 'mlle' THEN 2 WHEN 'ms' THEN 2 WHEN 'mrs' THEN 3
    WHEN 'mme' THEN 3 WHEN 'master' THEN 4 WHEN 'lady' THEN 5 WHEN 'countess' THEN 5 WHEN 'the countess' THEN 5
    WHEN 'capt' THEN 5 WHEN 'col' THEN 5 WHEN 'don' THEN 5 WHEN 'dr' THEN 5 WHEN 'major' THEN 5 WHEN 'rev' THEN 5
    WHEN 'sir' THEN 5 WHEN 'jonkheer' THEN 5 WHEN 'dona' THEN 5 ELSE 0 END AS code_c
FROM t
