WITH d AS (SELECT DISTINCT * FROM persons),
h AS (SELECT household_id, arg_min(target, person_id COLLATE "C") AS head_target FROM d WHERE parentesco1 = 1 GROUP BY 1)
SELECT person_id, household_id, target AS before,
       CASE WHEN household_id IN (SELECT household_id FROM h) THEN h.head_target ELSE target END AS target
FROM d LEFT JOIN h USING (household_id)
