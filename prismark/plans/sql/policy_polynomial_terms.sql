WITH d AS (SELECT DISTINCT * FROM policies),
x AS (SELECT id, COLUMNS(lambda c: c IN ('ps_reg_01', 'ps_reg_02', 'ps_reg_03', 'ps_car_12', 'ps_car_13', 'ps_car_14', 'ps_car_15', 'ps_calc_01', 'ps_calc_02'))
             ::DOUBLE FROM d)
SELECT id,
  nullif(ps_reg_01, -1) ^ 2 AS ps_reg_01_sq,
  nullif(ps_reg_01, -1) * nullif(ps_reg_02, -1) AS ps_reg_01_x_ps_reg_02,
  nullif(ps_reg_01, -1) * nullif(ps_reg_03, -1) AS ps_reg_01_x_ps_reg_03,
  nullif(ps_reg_01, -1) * nullif(ps_car_12, -1) AS ps_reg_01_x_ps_car_12,
  nullif(ps_reg_01, -1) * nullif(ps_car_13, -1) AS ps_reg_01_x_ps_car_13,
  nullif(ps_reg_01, -1) * nullif(ps_car_14, -1) AS ps_reg_01_x_ps_car_14,
  nullif(ps_reg_01, -1) * nullif(ps_car_15, -1) AS ps_reg_01_x_ps_car_15,
  nullif(ps_reg_01, -1) * nullif(ps_calc_01, -1) AS ps_reg_01_x_ps_calc_01,
  nullif(ps_reg_01, -1) * nullif(ps_calc_02, -1) AS ps_reg_01_x_ps_calc_02,
  nullif(ps_reg_02, -1) ^ 2 AS ps_reg_02_sq,
  nullif(ps_reg_02, -1) * nullif(ps_reg_03, -1) AS ps_reg_02_x_ps_reg_03,
  nullif(ps_reg_02, -1) * nullif(ps_car_12, -1) AS ps_reg_02_x_ps_car_12,
  nullif(ps_reg_02, -1) * nullif(ps_car_13, -1) AS ps_reg_02_x_ps_car_13,
  nullif(ps_reg_02, -1) * nullif(ps_car_14, -1) AS ps_reg_02_x_ps_car_14,
  nullif(ps_reg_02, -1) * nullif(ps_car_15, -1) AS ps_reg_02_x_ps_car_15,
  nullif(ps_reg_02, -1) * nullif(ps_calc_01, -1) AS ps_reg_02_x_ps_calc_01,
  nullif(ps_reg_02, -1) * nullif(ps_calc_02, -1) AS ps_reg_02_x_ps_calc_02,
  nullif(ps_reg_03, -1) ^ 2 AS ps_reg_03_sq,
  nullif(ps_reg_03, -1) * nullif(ps_car_12, -1) AS ps_reg_03_x_ps_car_12,
  nullif(ps_reg_03, -1) * nullif(ps_car_13, -1) AS ps_reg_03_x_ps_car_13,
  nullif(ps_reg_03, -1) * nullif(ps_car_14, -1) AS ps_reg_03_x_ps_car_14,
  nullif(ps_reg_03, -1) * nullif(ps_car_15, -1) AS ps_reg_03_x_ps_car_15,
  nullif(ps_reg_03, -1) * nullif(ps_calc_01, -1) AS ps_reg_03_x_ps_calc_01,
  nullif(ps_reg_03, -1) * nullif(ps_calc_02, -1) AS ps_reg_03_x_ps_calc_02,
  nullif(ps_car_12, -1) ^ 2 AS ps_car_12_sq,
  nullif(ps_car_12, -1) * nullif(ps_car_13, -1) AS ps_car_12_x_ps_car_13,
  nullif(ps_car_12, -1) * nullif(ps_car_14, -1) AS ps_car_12_x_ps_car_14,
  nullif(ps_car_12, -1) * nullif(ps_car_15, -1) AS ps_car_12_x_ps_car_15,
  nullif(ps_car_12, -1) * nullif(ps_calc_01, -1) AS ps_car_12_x_ps_calc_01,
  nullif(ps_car_12, -1) * nullif(ps_calc_02, -1) AS ps_car_12_x_ps_calc_02,
  nullif(ps_car_13, -1) ^ 2 AS ps_car_13_sq,
  nullif(ps_car_13, -1) * nullif(ps_car_14, -1) AS ps_car_13_x_ps_car_14,
  nullif(ps_car_13, -1) * nullif(ps_car_15, -1) AS ps_car_13_x_ps_car_15,
  nullif(ps_car_13, -1) * nullif(ps_calc_01, -1) AS ps_car_13_x_ps_calc_01,
  nullif(ps_car_13, -1) * nullif(ps_calc_02, -1) AS ps_car_13_x_ps_calc_02,
  nullif(ps_car_14, -1) ^ 2 AS ps_car_14_sq,
  nullif(ps_car_14, -1) * nullif(ps_car_15, -1) AS ps_car_14_x_ps_car_15,
  nullif(ps_car_14, -1) * nullif(ps_calc_01, -1) AS ps_car_14_x_ps_calc_01,
  nullif(ps_car_14, -1) * nullif(ps_calc_02, -1) AS ps_car_14_x_ps_calc_02,
  nullif(ps_car_15, -1) ^ 2 AS ps_car_15_sq,
  nullif(ps_car_15, -1) * nullif(ps_calc_01, -1) AS ps_car_15_x_ps_calc_01,
  nullif(ps_car_15, -1) * nullif(ps_calc_02, -1) AS ps_car_15_x_ps_calc_02,
  nullif(ps_calc_01, -1) ^ 2 AS ps_calc_01_sq,
  nullif(ps_calc_01, -1) * nullif(ps_calc_02, -1) AS ps_calc_01_x_ps_calc_02,
  nullif(ps_calc_02, -1) ^ 2 AS ps_calc_02_sq
FROM x
