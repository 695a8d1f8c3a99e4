WITH d AS (SELECT DISTINCT * FROM persons WHERE parentesco1 = 1),
m AS (SELECT median(age::DOUBLE) AS m_age, median(escolari::DOUBLE) AS m_escolari, median(meaneduc::DOUBLE) AS m_meaneduc, median(overcrowding::DOUBLE) AS m_overcrowding, median(v2a1::DOUBLE) AS m_v2a1, median(rooms::DOUBLE) AS m_rooms FROM d WHERE target IS NOT NULL),
r AS (SELECT min(coalesce(age::DOUBLE, m_age)) AS lo_age, max(coalesce(age::DOUBLE, m_age)) AS hi_age, min(coalesce(escolari::DOUBLE, m_escolari)) AS lo_escolari, max(coalesce(escolari::DOUBLE, m_escolari)) AS hi_escolari, min(coalesce(meaneduc::DOUBLE, m_meaneduc)) AS lo_meaneduc, max(coalesce(meaneduc::DOUBLE, m_meaneduc)) AS hi_meaneduc, min(coalesce(overcrowding::DOUBLE, m_overcrowding)) AS lo_overcrowding, max(coalesce(overcrowding::DOUBLE, m_overcrowding)) AS hi_overcrowding, min(coalesce(v2a1::DOUBLE, m_v2a1)) AS lo_v2a1, max(coalesce(v2a1::DOUBLE, m_v2a1)) AS hi_v2a1, min(coalesce(rooms::DOUBLE, m_rooms)) AS lo_rooms, max(coalesce(rooms::DOUBLE, m_rooms)) AS hi_rooms FROM d, m WHERE target IS NOT NULL)
SELECT person_id,
  CASE WHEN hi_age = lo_age THEN 0.0 ELSE (coalesce(age::DOUBLE, m_age) - lo_age) / (hi_age - lo_age) END AS s_age,
  CASE WHEN hi_escolari = lo_escolari THEN 0.0 ELSE (coalesce(escolari::DOUBLE, m_escolari) - lo_escolari) / (hi_escolari - lo_escolari) END AS s_escolari,
  CASE WHEN hi_meaneduc = lo_meaneduc THEN 0.0 ELSE (coalesce(meaneduc::DOUBLE, m_meaneduc) - lo_meaneduc) / (hi_meaneduc - lo_meaneduc) END AS s_meaneduc,
  CASE WHEN hi_overcrowding = lo_overcrowding THEN 0.0 ELSE (coalesce(overcrowding::DOUBLE, m_overcrowding) - lo_overcrowding) / (hi_overcrowding - lo_overcrowding) END AS s_overcrowding,
  CASE WHEN hi_v2a1 = lo_v2a1 THEN 0.0 ELSE (coalesce(v2a1::DOUBLE, m_v2a1) - lo_v2a1) / (hi_v2a1 - lo_v2a1) END AS s_v2a1,
  CASE WHEN hi_rooms = lo_rooms THEN 0.0 ELSE (coalesce(rooms::DOUBLE, m_rooms) - lo_rooms) / (hi_rooms - lo_rooms) END AS s_rooms
FROM d, m, r
