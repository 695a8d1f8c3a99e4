SELECT id, TRY_CAST(trim(inc_angle) AS DOUBLE) AS angle, is_iceberg, band_1, band_2
FROM radar_scans
WHERE len(band_1) = 5625 AND len(band_2) = 5625
  AND len(list_filter(band_1, lambda x: x IS NULL)) = 0 AND len(list_filter(band_2, lambda x: x IS NULL)) = 0
