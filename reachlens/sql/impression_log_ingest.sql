SELECT * FROM impression_log
WHERE impressions IS NOT NULL AND clicks IS NOT NULL
  AND coalesce(len(list_filter(segments, lambda x: x IS NULL)), 0) = 0
