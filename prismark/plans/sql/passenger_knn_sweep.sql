WITH x AS (
  SELECT passenger_id, survived, pclass::DOUBLE AS a, (sex = 'female')::INT::DOUBLE AS b, sibsp::DOUBLE AS c,
         parch::DOUBLE AS d, coalesce(fare, 0.0) AS e FROM passengers WHERE survived IS NOT NULL
),
pairs AS (
  SELECT q.passenger_id AS qid, q.survived AS truth, p.survived AS vote,
         row_number() OVER (PARTITION BY q.passenger_id ORDER BY
           sqrt((q.a - p.a) ^ 2 + (q.b - p.b) ^ 2 + (q.c - p.c) ^ 2 + (q.d - p.d) ^ 2 + (q.e - p.e) ^ 2), p.passenger_id) AS rk
  FROM x q JOIN x p ON q.passenger_id % 10 IN (0, 1, 2) AND p.passenger_id % 10 NOT IN (0, 1, 2)
),
ks AS (SELECT unnest(range(1, 11)) AS k),
pred AS (
  SELECT k, qid, any_value(truth) AS truth, (2 * sum(vote) > count(*))::INT AS p
  FROM pairs, ks WHERE rk <= k GROUP BY k, qid
),
acc AS (SELECT k::INT AS k, avg((p = truth)::INT::DOUBLE) AS accuracy FROM pred GROUP BY k)
SELECT k, accuracy, k = (SELECT min(k) FROM acc WHERE accuracy = (SELECT max(accuracy) FROM acc)) AS best FROM acc
