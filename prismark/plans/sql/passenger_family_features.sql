-- Family size, family-size flags and log fare.
SELECT passenger_id, sibsp + parch + 1 AS fsize,
  (sibsp + parch + 1 = 1)::INT AS single, (sibsp + parch + 1 = 2)::INT AS small,
  (sibsp + parch + 1 BETWEEN 3 AND 4)::INT AS medium, (sibsp + parch + 1 >= 5)::INT AS large,
  CASE WHEN fare > 0 THEN ln(fare) ELSE 0 END AS log_fare
FROM passengers
