WITH p AS (SELECT id, TRY_CAST(trim(inc_angle) AS DOUBLE) AS parsed FROM radar_scans),
f AS (SELECT id, parsed, last_value(parsed IGNORE NULLS) OVER (ORDER BY id COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS angle FROM p)
SELECT id, angle, parsed IS NULL AND angle IS NOT NULL AS filled FROM f
