WITH d AS (SELECT DISTINCT * FROM persons)
SELECT person_id, household_id, target FROM d
WHERE household_id IN (SELECT household_id FROM d GROUP BY 1 HAVING sum(parentesco1) = 0)
