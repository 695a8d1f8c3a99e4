WITH n AS (
  SELECT passenger_id, survived, pclass,
    nullif(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS name,
    lower(nullif(regexp_replace(regexp_replace(sex, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '')) AS sex,
    age, sibsp, parch,
    nullif(regexp_replace(regexp_replace(ticket, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS ticket,
    fare,
    nullif(regexp_replace(regexp_replace(cabin, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS cabin,
    nullif(regexp_replace(regexp_replace(embarked, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS embarked
  FROM passengers
)
SELECT * FROM n
WHERE pclass IN (1, 2, 3) AND sex IN ('male', 'female') AND (age IS NULL OR age BETWEEN 0 AND 120)
  AND (fare IS NULL OR fare >= 0) AND (sibsp IS NULL OR sibsp >= 0) AND (parch IS NULL OR parch >= 0)
  AND (embarked IS NULL OR embarked IN ('S', 'C', 'Q'))
