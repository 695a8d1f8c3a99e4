WITH d AS (SELECT DISTINCT * FROM persons),
m AS (SELECT household_id, count(*) AS members, max(parentesco1 = 1) AS has_head FROM d GROUP BY 1)
SELECT person_id, (CASE WHEN has_head THEN 1 + members % 4 ELSE 4 END)::INT AS target
FROM d JOIN m USING (household_id) WHERE target IS NULL
