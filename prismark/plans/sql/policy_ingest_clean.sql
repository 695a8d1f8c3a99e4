WITH n AS (SELECT DISTINCT id, target, quote_ts,
  nullif(ps_ind_01, -1) AS ps_ind_01,
  nullif(ps_ind_02_cat, -1) AS ps_ind_02_cat,
  nullif(ps_ind_03, -1) AS ps_ind_03,
  nullif(ps_ind_04_cat, -1) AS ps_ind_04_cat,
  nullif(ps_ind_05_cat, -1) AS ps_ind_05_cat,
  nullif(ps_ind_06_bin, -1) AS ps_ind_06_bin,
  nullif(ps_ind_07_bin, -1) AS ps_ind_07_bin,
  nullif(ps_ind_08_bin, -1) AS ps_ind_08_bin,
  nullif(ps_ind_09_bin, -1) AS ps_ind_09_bin,
  nullif(ps_ind_12_bin, -1) AS ps_ind_12_bin,
  nullif(ps_ind_14, -1) AS ps_ind_14,
  nullif(ps_ind_15, -1) AS ps_ind_15,
  nullif(ps_ind_16_bin, -1) AS ps_ind_16_bin,
  nullif(ps_ind_17_bin, -1) AS ps_ind_17_bin,
  nullif(ps_ind_18_bin, -1) AS ps_ind_18_bin,
  nullif(ps_reg_01, -1) AS ps_reg_01,
  nullif(ps_reg_02, -1) AS ps_reg_02,
  nullif(ps_reg_03, -1) AS ps_reg_03,
  nullif(ps_car_01_cat, -1) AS ps_car_01_cat,
  nullif(ps_car_02_cat, -1) AS ps_car_02_cat,
  nullif(ps_car_03_cat, -1) AS ps_car_03_cat,
  nullif(ps_car_04_cat, -1) AS ps_car_04_cat,
  nullif(ps_car_05_cat, -1) AS ps_car_05_cat,
  nullif(ps_car_06_cat, -1) AS ps_car_06_cat,
  nullif(ps_car_07_cat, -1) AS ps_car_07_cat,
  nullif(ps_car_08_cat, -1) AS ps_car_08_cat,
  nullif(ps_car_09_cat, -1) AS ps_car_09_cat,
  nullif(ps_car_10_cat, -1) AS ps_car_10_cat,
  nullif(ps_car_11_cat, -1) AS ps_car_11_cat,
  nullif(ps_car_11, -1) AS ps_car_11,
  nullif(ps_car_12, -1) AS ps_car_12,
  nullif(ps_car_13, -1) AS ps_car_13,
  nullif(ps_car_14, -1) AS ps_car_14,
  nullif(ps_car_15, -1) AS ps_car_15,
  nullif(ps_calc_01, -1) AS ps_calc_01,
  nullif(ps_calc_02, -1) AS ps_calc_02,
  nullif(ps_calc_05, -1) AS ps_calc_05,
  nullif(ps_calc_09, -1) AS ps_calc_09,
  nullif(ps_calc_15_bin, -1) AS ps_calc_15_bin,
  nullif(ps_calc_16_bin, -1) AS ps_calc_16_bin
FROM policies)
SELECT * FROM n
WHERE id IS NOT NULL AND quote_ts IS NOT NULL AND (target IS NULL OR target IN (0, 1))
  AND (ps_ind_06_bin IS NULL OR ps_ind_06_bin IN (0, 1)) AND (ps_ind_07_bin IS NULL OR ps_ind_07_bin IN (0, 1)) AND (ps_ind_08_bin IS NULL OR ps_ind_08_bin IN (0, 1)) AND (ps_ind_09_bin IS NULL OR ps_ind_09_bin IN (0, 1)) AND (ps_ind_12_bin IS NULL OR ps_ind_12_bin IN (0, 1)) AND (ps_ind_16_bin IS NULL OR ps_ind_16_bin IN (0, 1)) AND (ps_ind_17_bin IS NULL OR ps_ind_17_bin IN (0, 1)) AND (ps_ind_18_bin IS NULL OR ps_ind_18_bin IN (0, 1)) AND (ps_calc_15_bin IS NULL OR ps_calc_15_bin IN (0, 1)) AND (ps_calc_16_bin IS NULL OR ps_calc_16_bin IN (0, 1))
