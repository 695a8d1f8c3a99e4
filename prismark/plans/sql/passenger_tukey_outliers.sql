-- Labelled passengers outside the Tukey fences in more than two of age, sibsp, parch, fare.
WITH l AS (SELECT * FROM passengers WHERE survived IS NOT NULL),
q AS (SELECT quantile_cont(age, 0.25) a1, quantile_cont(age, 0.75) a3, quantile_cont(sibsp, 0.25) s1,
             quantile_cont(sibsp, 0.75) s3, quantile_cont(parch, 0.25) p1, quantile_cont(parch, 0.75) p3,
             quantile_cont(fare, 0.25) f1, quantile_cont(fare, 0.75) f3 FROM l),
f AS (SELECT passenger_id,
  coalesce((age < a1 - 1.5 * (a3 - a1) OR age > a3 + 1.5 * (a3 - a1))::INT, 0)
  + coalesce((sibsp < s1 - 1.5 * (s3 - s1) OR sibsp > s3 + 1.5 * (s3 - s1))::INT, 0)
  + coalesce((parch < p1 - 1.5 * (p3 - p1) OR parch > p3 + 1.5 * (p3 - p1))::INT, 0)
  + coalesce((fare < f1 - 1.5 * (f3 - f1) OR fare > f3 + 1.5 * (f3 - f1))::INT, 0) AS n_outlier_cols
  FROM l, q)
SELECT * FROM f WHERE n_outlier_cols > 2
