WITH d AS (SELECT DISTINCT * FROM persons)
SELECT household_id,
  min(age::DOUBLE) AS age_min, max(age::DOUBLE) AS age_max, coalesce(sum(age::DOUBLE), 0) AS age_sum, count(age) AS age_count, stddev_samp(age::DOUBLE) AS age_std, max(age::DOUBLE) - min(age::DOUBLE) AS age_range,
  min(escolari::DOUBLE) AS escolari_min, max(escolari::DOUBLE) AS escolari_max, coalesce(sum(escolari::DOUBLE), 0) AS escolari_sum, count(escolari) AS escolari_count, stddev_samp(escolari::DOUBLE) AS escolari_std, max(escolari::DOUBLE) - min(escolari::DOUBLE) AS escolari_range,
  min(rez_esc::DOUBLE) AS rez_esc_min, max(rez_esc::DOUBLE) AS rez_esc_max, coalesce(sum(rez_esc::DOUBLE), 0) AS rez_esc_sum, count(rez_esc) AS rez_esc_count, stddev_samp(rez_esc::DOUBLE) AS rez_esc_std, max(rez_esc::DOUBLE) - min(rez_esc::DOUBLE) AS rez_esc_range,
  min(male::DOUBLE) AS male_min, max(male::DOUBLE) AS male_max, coalesce(sum(male::DOUBLE), 0) AS male_sum, count(male) AS male_count, stddev_samp(male::DOUBLE) AS male_std, max(male::DOUBLE) - min(male::DOUBLE) AS male_range,
  min(v18q::DOUBLE) AS v18q_min, max(v18q::DOUBLE) AS v18q_max, coalesce(sum(v18q::DOUBLE), 0) AS v18q_sum, count(v18q) AS v18q_count, stddev_samp(v18q::DOUBLE) AS v18q_std, max(v18q::DOUBLE) - min(v18q::DOUBLE) AS v18q_range,
  min(mobilephone::DOUBLE) AS mobilephone_min, max(mobilephone::DOUBLE) AS mobilephone_max, coalesce(sum(mobilephone::DOUBLE), 0) AS mobilephone_sum, count(mobilephone) AS mobilephone_count, stddev_samp(mobilephone::DOUBLE) AS mobilephone_std, max(mobilephone::DOUBLE) - min(mobilephone::DOUBLE) AS mobilephone_range
FROM d GROUP BY 1
