-- One-hot port, sex and class (vocabulary of the labelled rows).
SELECT passenger_id,
  (embarked = 'C')::INT AS embarked_C, (embarked = 'Q')::INT AS embarked_Q, (embarked = 'S')::INT AS embarked_S,
  coalesce((sex = 'female')::INT, 0) AS sex_female, coalesce((sex = 'male')::INT, 0) AS sex_male,
  (pclass = 1)::INT AS pclass_1, (pclass = 2)::INT AS pclass_2, (pclass = 3)::INT AS pclass_3
FROM (SELECT passenger_id, coalesce(embarked, '') AS embarked, sex, pclass FROM passengers)
