WITH t AS (
  SELECT passenger_id, survived, regexp_replace(upper(ticket), '[./\s]', '', 'g') AS written FROM passengers
), p AS (
  SELECT *, CASE WHEN regexp_matches(written, '[0-9]') THEN written ELSE '#' || passenger_id END AS party FROM t
)
SELECT a.passenger_id, count(b.passenger_id) + 1 AS party_size, count(b.survived) AS others_labelled,
       coalesce(sum(b.survived), 0)::BIGINT AS others_survived, avg(b.survived) AS others_rate
FROM p a LEFT JOIN p b ON a.party = b.party AND a.passenger_id <> b.passenger_id
GROUP BY a.passenger_id
