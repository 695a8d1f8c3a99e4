WITH d AS (SELECT DISTINCT * FROM persons)
SELECT household_id, count(*) AS members, count(DISTINCT target) AS labels
FROM d GROUP BY 1 HAVING count(DISTINCT target) >= 2
