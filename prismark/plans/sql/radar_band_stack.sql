SELECT id,
  flatten(list_transform(range(1, 5626), lambda i: [band_1[i], band_2[i], ((band_1[i] + band_2[i]) / 2)::FLOAT])) AS image,
  75 AS height, 75 AS width, 3 AS channels, is_iceberg
FROM radar_scans
WHERE len(band_1) = 5625 AND len(band_2) = 5625
  AND len(list_filter(band_1, lambda x: x IS NULL)) = 0 AND len(list_filter(band_2, lambda x: x IS NULL)) = 0
