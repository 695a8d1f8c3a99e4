WITH d AS (SELECT DISTINCT * FROM persons WHERE parentesco1 = 1),
cols(name, pos) AS (VALUES ('age', 0), ('SQBage', 1), ('agesq', 2), ('escolari', 3), ('SQBescolari', 4), ('male', 5),
  ('female', 6), ('area1', 7), ('area2', 8), ('hhsize', 9), ('tamviv', 10), ('hogar_nin', 11), ('meaneduc', 12),
  ('SQBmeaned', 13), ('rooms', 14), ('bedrooms', 15), ('overcrowding', 16), ('qmobilephone', 17)),
long AS (
  SELECT person_id, name, v FROM (UNPIVOT (SELECT person_id, age, SQBage, agesq, escolari, SQBescolari, male, female,
      area1, area2, hhsize, tamviv, hogar_nin, meaneduc, SQBmeaned, rooms, bedrooms, overcrowding, qmobilephone FROM d)
    ON COLUMNS(* EXCLUDE (person_id))::DOUBLE INTO NAME name VALUE v)
),
r AS (
  SELECT x.name AS a, y.name AS b, regr_sxx(y.v, x.v) AS sxx, regr_syy(y.v, x.v) AS syy, regr_sxy(y.v, x.v) AS sxy,
         count(*) AS n
  FROM long x JOIN long y ON x.person_id = y.person_id GROUP BY 1, 2
),
hits AS (
  SELECT cb.name AS "column", ca.name AS partner, ca.pos AS ppos
  FROM r JOIN cols ca ON ca.name = r.a JOIN cols cb ON cb.name = r.b
  WHERE ca.pos < cb.pos AND n >= 2 AND sxx > 0 AND syy > 0 AND abs(sxy / sqrt(sxx * syy)) > 0.95
)
SELECT c.name AS "column", h.partner IS NOT NULL AS dropped, h.partner
FROM cols c LEFT JOIN (SELECT "column", arg_min(partner, ppos) AS partner FROM hits GROUP BY 1) h ON h."column" = c.name
