WITH d AS (SELECT DISTINCT id, ps_car_04_cat, ps_car_13 FROM policies),
r AS (SELECT *, row_number() OVER (PARTITION BY ps_car_04_cat ORDER BY ps_car_13 DESC, id) AS rank FROM d)
SELECT id, ps_car_04_cat, ps_car_13, rank::INT AS rank FROM r WHERE rank <= 5
