WITH d AS (SELECT DISTINCT * FROM policies),
x AS (SELECT id, target, nullif(COLUMNS(lambda c: c IN ('ps_reg_01', 'ps_reg_02', 'ps_reg_03', 'ps_car_12', 'ps_car_13', 'ps_car_14',
             'ps_car_15', 'ps_calc_01', 'ps_calc_02'))::DOUBLE, -1) FROM d),
m AS (SELECT avg(COLUMNS(* EXCLUDE (id, target))) FROM x WHERE target IS NOT NULL),
s AS (SELECT stddev_pop(COLUMNS(* EXCLUDE (id, target))) FROM x WHERE target IS NOT NULL)
SELECT x.id,
  CASE WHEN s.ps_reg_01 = 0 THEN x.ps_reg_01 * 0 ELSE (x.ps_reg_01 - m.ps_reg_01) / s.ps_reg_01 END AS z_ps_reg_01,
  CASE WHEN s.ps_reg_02 = 0 THEN x.ps_reg_02 * 0 ELSE (x.ps_reg_02 - m.ps_reg_02) / s.ps_reg_02 END AS z_ps_reg_02,
  CASE WHEN s.ps_reg_03 = 0 THEN x.ps_reg_03 * 0 ELSE (x.ps_reg_03 - m.ps_reg_03) / s.ps_reg_03 END AS z_ps_reg_03,
  CASE WHEN s.ps_car_12 = 0 THEN x.ps_car_12 * 0 ELSE (x.ps_car_12 - m.ps_car_12) / s.ps_car_12 END AS z_ps_car_12,
  CASE WHEN s.ps_car_13 = 0 THEN x.ps_car_13 * 0 ELSE (x.ps_car_13 - m.ps_car_13) / s.ps_car_13 END AS z_ps_car_13,
  CASE WHEN s.ps_car_14 = 0 THEN x.ps_car_14 * 0 ELSE (x.ps_car_14 - m.ps_car_14) / s.ps_car_14 END AS z_ps_car_14,
  CASE WHEN s.ps_car_15 = 0 THEN x.ps_car_15 * 0 ELSE (x.ps_car_15 - m.ps_car_15) / s.ps_car_15 END AS z_ps_car_15,
  CASE WHEN s.ps_calc_01 = 0 THEN x.ps_calc_01 * 0 ELSE (x.ps_calc_01 - m.ps_calc_01) / s.ps_calc_01 END AS z_ps_calc_01,
  CASE WHEN s.ps_calc_02 = 0 THEN x.ps_calc_02 * 0 ELSE (x.ps_calc_02 - m.ps_calc_02) / s.ps_calc_02 END AS z_ps_calc_02
FROM x, m, s
