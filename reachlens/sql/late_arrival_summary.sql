SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000) AS late_rows,
       max(epoch_us(ingest_time) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM impression_log WHERE event_time IS NOT NULL
GROUP BY 1
