-- Non-null count, distinct values, most frequent value (ties: smallest) and its frequency per text column.
WITH l AS (UNPIVOT (SELECT name, sex, ticket, cabin, embarked FROM passengers)
           ON name, sex, ticket, cabin, embarked INTO NAME "column" VALUE v),
c AS (SELECT "column", v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, encode(v)) AS rk FROM c),
names AS (SELECT unnest(['name', 'sex', 'ticket', 'cabin', 'embarked']) AS "column"),
s AS (SELECT "column", sum(n) AS count, count(*) AS distinct_, max(CASE WHEN rk = 1 THEN v END) AS top,
        max(CASE WHEN rk = 1 THEN n END) AS freq FROM r GROUP BY "column")
SELECT n."column", coalesce(s.count, 0)::BIGINT AS count, coalesce(s.distinct_, 0) AS "distinct", s.top, s.freq
FROM names n LEFT JOIN s USING ("column")
