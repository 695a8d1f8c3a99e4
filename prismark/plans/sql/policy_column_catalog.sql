WITH d AS (SELECT DISTINCT * FROM policies),
cols AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'policies'
),
present AS (
  SELECT "column", count(v) FILTER (WHERE v <> -1) AS present
  FROM (UNPIVOT d ON COLUMNS(* EXCLUDE (quote_ts)) INTO NAME "column" VALUE v)
  GROUP BY 1
  UNION ALL
  SELECT 'quote_ts', count(quote_ts) FROM d
)
SELECT c.column_name AS "column",
       CASE WHEN c.data_type = 'BIGINT' THEN 'bigint' WHEN c.data_type = 'INTEGER' THEN 'int'
            WHEN c.data_type = 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS dtype,
       CASE c.column_name WHEN 'id' THEN 'id' WHEN 'target' THEN 'target' WHEN 'quote_ts' THEN 'time' ELSE 'input' END AS role,
       CASE WHEN c.column_name LIKE '%bin%' OR c.column_name = 'target' THEN 'binary'
            WHEN c.column_name LIKE '%cat%' OR c.column_name = 'id' THEN 'nominal'
            WHEN c.column_name = 'quote_ts' THEN NULL
            WHEN c.data_type IN ('INTEGER', 'BIGINT') THEN 'ordinal'
            ELSE 'interval' END AS level,
       c.column_name <> 'id' AS keep,
       (SELECT count(*) FROM d) AS rows,
       coalesce(p.present, 0) AS present
FROM cols c LEFT JOIN present p ON p."column" = c.column_name
