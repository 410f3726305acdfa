SELECT ad_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT cookie_id) AS reach,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM impression_log WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
