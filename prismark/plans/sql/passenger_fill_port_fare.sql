-- Null port becomes 'S'; null fare becomes the labelled rows' median fare.
WITH m AS (SELECT median(fare) AS mf FROM passengers WHERE survived IS NOT NULL)
SELECT passenger_id, coalesce(embarked, 'S') AS embarked, coalesce(fare, m.mf) AS fare FROM passengers, m
