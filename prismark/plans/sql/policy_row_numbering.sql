WITH d AS (SELECT DISTINCT id, quote_ts FROM policies)
SELECT id, row_number() OVER (ORDER BY quote_ts, id) - 1 AS row_index FROM d
