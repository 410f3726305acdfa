WITH reported AS (
  SELECT cookie_id, segment, max(event_time) AS last_reported
  FROM (SELECT cookie_id, event_time, unnest(segments) AS segment FROM impression_log)
  WHERE segment IN (SELECT segment FROM segment_catalog) GROUP BY ALL
), listed AS (
  SELECT cookie_id, list({'segment': segment, 'last_reported': last_reported} ORDER BY segment) AS reported FROM reported GROUP BY 1
)
SELECT cookie_id, min(event_time) AS first_seen, max(event_time) AS last_seen, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, count(DISTINCT ad_id) AS ads, coalesce(any_value(reported), []) AS segments
FROM impression_log LEFT JOIN listed USING (cookie_id)
WHERE cookie_id IS NOT NULL GROUP BY 1
