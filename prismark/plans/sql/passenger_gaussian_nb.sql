WITH x AS (
  SELECT passenger_id, survived, pclass::DOUBLE AS pclass, (sex = 'female')::INT::DOUBLE AS is_female,
         sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch, coalesce(fare, 0.0) AS fare
  FROM passengers
),
lab AS (SELECT * FROM x WHERE survived IS NOT NULL),
eps AS (SELECT 1e-9 * greatest(var_pop(pclass), var_pop(is_female), var_pop(sibsp), var_pop(parch), var_pop(fare)) AS e FROM lab),
c AS (
  SELECT survived AS cls, count(*) / (SELECT count(*) FROM lab) AS prior,
    avg(pclass) AS m1, var_pop(pclass) + e AS v1, avg(is_female) AS m2, var_pop(is_female) + e AS v2,
    avg(sibsp) AS m3, var_pop(sibsp) + e AS v3, avg(parch) AS m4, var_pop(parch) + e AS v4,
    avg(fare) AS m5, var_pop(fare) + e AS v5
  FROM lab, eps GROUP BY survived, e
),
l AS (
  SELECT x.passenger_id, c.cls,
    ln(prior)
    - 0.5 * ln(2 * pi() * v1) - (x.pclass - m1) ^ 2 / (2 * v1)
    - 0.5 * ln(2 * pi() * v2) - (x.is_female - m2) ^ 2 / (2 * v2)
    - 0.5 * ln(2 * pi() * v3) - (x.sibsp - m3) ^ 2 / (2 * v3)
    - 0.5 * ln(2 * pi() * v4) - (x.parch - m4) ^ 2 / (2 * v4)
    - 0.5 * ln(2 * pi() * v5) - (x.fare - m5) ^ 2 / (2 * v5) AS ll
  FROM x, c WHERE x.survived IS NULL
),
p AS (
  SELECT passenger_id, 1 / (1 + exp(max(ll) FILTER (WHERE cls = 0) - max(ll) FILTER (WHERE cls = 1))) AS p_survived
  FROM l GROUP BY 1
)
SELECT passenger_id, p_survived, (p_survived > 0.5)::INT AS survived FROM p
