WITH d AS (SELECT DISTINCT id, ps_reg_01, ps_car_02_cat, ps_car_04_cat FROM policies),
x AS (
  SELECT id,
    CASE WHEN ps_reg_01 = -1 THEN 'nan' ELSE ps_reg_01::VARCHAR END || '_' ||
    CASE WHEN ps_car_02_cat = -1 THEN 'nan' ELSE ps_car_02_cat::VARCHAR END AS x1,
    CASE WHEN ps_reg_01 = -1 THEN 'nan' ELSE ps_reg_01::VARCHAR END || '_' ||
    CASE WHEN ps_car_04_cat = -1 THEN 'nan' ELSE ps_car_04_cat::VARCHAR END AS x2
  FROM d
),
c1 AS (SELECT x1, (dense_rank() OVER (ORDER BY x1 COLLATE "C") - 1)::INT AS x1_code FROM (SELECT DISTINCT x1 FROM x)),
c2 AS (SELECT x2, (dense_rank() OVER (ORDER BY x2 COLLATE "C") - 1)::INT AS x2_code FROM (SELECT DISTINCT x2 FROM x))
SELECT id, x1, x1_code, x2, x2_code FROM x JOIN c1 USING (x1) JOIN c2 USING (x2)
