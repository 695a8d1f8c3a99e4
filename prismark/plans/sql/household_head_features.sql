WITH d AS (SELECT DISTINCT * FROM persons WHERE parentesco1 = 1),
f AS (
  SELECT person_id, household_id,
    CASE WHEN epared1 >= epared2 AND epared1 >= epared3 THEN 0 WHEN epared2 >= epared3 THEN 1 ELSE 2 END AS walls,
    CASE WHEN etecho1 >= etecho2 AND etecho1 >= etecho3 THEN 0 WHEN etecho2 >= etecho3 THEN 1 ELSE 2 END AS roof,
    CASE WHEN eviv1 >= eviv2 AND eviv1 >= eviv3 THEN 0 WHEN eviv2 >= eviv3 THEN 1 ELSE 2 END AS floor,
    CASE WHEN noelec = 1 THEN 0 WHEN coopele = 1 THEN 1 WHEN public = 1 THEN 2 WHEN planpri = 1 THEN 3 END AS elec,
    *
  FROM d
)
SELECT person_id, household_id, walls, roof, floor, (walls + roof + floor)::INT AS wrf, elec::INT AS elec,
  (coalesce(sanitario1, 0) + coalesce((elec = 0)::INT, 0) + coalesce(pisonotiene, 0) + coalesce(abastaguano, 0)
   + coalesce((cielorazo = 0)::INT, 0))::INT AS warning,
  (coalesce(refrig, 0) + coalesce(computer, 0) + coalesce((v18q1 > 0)::INT, 0) + coalesce(television, 0))::INT AS bonus,
  CASE WHEN tamviv <> 0 THEN qmobilephone / tamviv END AS phones_pc,
  CASE WHEN tamviv <> 0 THEN v18q1 / tamviv END AS tablets_pc,
  CASE WHEN tamviv <> 0 THEN rooms / tamviv END AS rooms_pc,
  CASE WHEN tamviv <> 0 THEN v2a1 / tamviv END AS rent_pc
FROM f
