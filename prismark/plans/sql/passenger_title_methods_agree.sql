-- Agreement of two readings of the title; a null on either side is a mismatch.
WITH t AS (
  SELECT CASE WHEN regexp_matches(name, '[A-Za-z]+\.') THEN regexp_extract(name, '([A-Za-z]+)\.', 1) END AS a,
         CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.')
              THEN nullif(regexp_replace(regexp_extract(name, '^[^,]*,([^.]*)\.', 1), '^\s+|\s+$', '', 'g'), '') END AS b
  FROM passengers)
SELECT count(*) AS rows, count(*) FILTER (WHERE a = b) AS agree, count(*) - count(*) FILTER (WHERE a = b) AS differ,
       count(*) = count(*) FILTER (WHERE a = b) AS all_agree
FROM t
