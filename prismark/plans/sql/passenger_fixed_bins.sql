-- Fixed bands: age decades (left-closed), age and fare bands (right-closed).
SELECT passenger_id,
  CASE WHEN age IS NULL THEN NULL ELSE (age >= 10)::INT + (age >= 20)::INT + (age >= 30)::INT + (age >= 40)::INT
       + (age >= 50)::INT + (age >= 60)::INT + (age >= 70)::INT END AS age_decade,
  CASE WHEN age IS NULL THEN NULL ELSE (age > 16)::INT + (age > 32)::INT + (age > 48)::INT + (age > 64)::INT END AS age_band,
  CASE WHEN fare IS NULL THEN NULL ELSE (fare > 7.91)::INT + (fare > 14.454)::INT + (fare > 31)::INT END AS fare_band
FROM passengers
