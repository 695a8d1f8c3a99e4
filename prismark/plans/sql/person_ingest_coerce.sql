WITH d AS (SELECT DISTINCT * FROM persons)
SELECT person_id, household_id, target,
  CASE WHEN lower(trim(dependency)) = 'yes' THEN 1.0 WHEN lower(trim(dependency)) = 'no' THEN 0.0
       ELSE TRY_CAST(trim(dependency) AS DOUBLE) END AS dependency,
  CASE WHEN lower(trim(edjefe)) = 'yes' THEN 1.0 WHEN lower(trim(edjefe)) = 'no' THEN 0.0
       ELSE TRY_CAST(trim(edjefe) AS DOUBLE) END AS edjefe,
  CASE WHEN lower(trim(edjefa)) = 'yes' THEN 1.0 WHEN lower(trim(edjefa)) = 'no' THEN 0.0
       ELSE TRY_CAST(trim(edjefa) AS DOUBLE) END AS edjefa,
  CASE WHEN rez_esc IS NULL AND (age < 7 OR age > 19) THEN 0.0 WHEN rez_esc > 5 THEN 5.0 ELSE rez_esc END AS rez_esc,
  coalesce(v18q1, 0.0) AS v18q1,
  CASE WHEN v2a1 IS NULL AND tipovivi1 = 1 THEN 0.0 ELSE v2a1 END AS v2a1
FROM d
