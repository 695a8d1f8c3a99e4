WITH x AS (
  SELECT passenger_id, survived, pclass::DOUBLE AS a, (sex = 'female')::INT::DOUBLE AS b, sibsp::DOUBLE AS c,
         parch::DOUBLE AS d, coalesce(fare, 0.0) AS e FROM passengers
),
pairs AS (
  SELECT q.passenger_id AS qid, p.passenger_id AS pid, p.survived,
         row_number() OVER (PARTITION BY q.passenger_id ORDER BY
           sqrt((q.a - p.a) ^ 2 + (q.b - p.b) ^ 2 + (q.c - p.c) ^ 2 + (q.d - p.d) ^ 2 + (q.e - p.e) ^ 2), p.passenger_id) AS rk
  FROM x q JOIN x p ON q.survived IS NULL AND p.survived IS NOT NULL
)
SELECT qid AS passenger_id, (sum(survived) >= 3)::INT AS survived, sum(survived)::INT AS votes
FROM pairs WHERE rk <= 5 GROUP BY qid
