WITH d AS (SELECT DISTINCT * FROM persons),
l AS (UNPIVOT (SELECT v2a1, tipovivi1, tipovivi2, tipovivi3, tipovivi4, tipovivi5 FROM d)
      ON tipovivi1, tipovivi2, tipovivi3, tipovivi4, tipovivi5 INTO NAME tenure VALUE f)
SELECT tenure, count(*) FILTER (WHERE f = 1 AND v2a1 IS NULL) AS missing_rent, count(*) FILTER (WHERE f = 1) AS persons,
       CASE WHEN count(*) FILTER (WHERE f = 1) > 0
            THEN count(*) FILTER (WHERE f = 1 AND v2a1 IS NULL) / count(*) FILTER (WHERE f = 1) END AS share
FROM l GROUP BY 1
