-- Each axis flips when a seeded hash of the id falls below one half.
WITH v AS (
  SELECT *,
    (((('0x' || substr(md5('radar-flip#h:' || id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.5 AS hflip,
    (((('0x' || substr(md5('radar-flip#v:' || id::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.5 AS vflip
  FROM radar_scans
  WHERE len(band_1) = 5625 AND len(band_2) = 5625
    AND len(list_filter(band_1, lambda x: x IS NULL)) = 0 AND len(list_filter(band_2, lambda x: x IS NULL)) = 0
)
SELECT id, hflip, vflip,
  list_transform(range(0, 5625), lambda i: band_1[(CASE WHEN vflip THEN 74 - i // 75 ELSE i // 75 END) * 75
                                            + (CASE WHEN hflip THEN 74 - i % 75 ELSE i % 75 END) + 1]) AS band_1,
  list_transform(range(0, 5625), lambda i: band_2[(CASE WHEN vflip THEN 74 - i // 75 ELSE i // 75 END) * 75
                                            + (CASE WHEN hflip THEN 74 - i % 75 ELSE i % 75 END) + 1]) AS band_2,
  is_iceberg
FROM v
