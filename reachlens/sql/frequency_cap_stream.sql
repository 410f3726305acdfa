WITH counted AS (
  SELECT campaign_id, cookie_id, date_trunc('day', event_time)::DATE AS day, ingest_time, greatest(coalesce(impressions, 0), 0) AS impressions
  FROM impression_log JOIN ad_catalog USING (ad_id)
  WHERE cookie_id IS NOT NULL AND event_time IS NOT NULL AND ingest_time < date_trunc('day', event_time) + INTERVAL 26 HOUR
), running AS (
  SELECT *, sum(impressions) OVER (PARTITION BY campaign_id, cookie_id, day ORDER BY ingest_time) AS total FROM counted
)
SELECT campaign_id, cookie_id, day, min(ingest_time) AS exceeded_at FROM running WHERE total > 10 GROUP BY 1, 2, 3
