SELECT DISTINCT unnest(segments) AS segment FROM impression_log
