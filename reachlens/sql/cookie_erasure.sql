WITH erased AS (
  SELECT cookie_id FROM impression_log WHERE cookie_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, cookie_id LIMIT 5
)
SELECT ad_id, site_id, count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM impression_log WHERE cookie_id IS NULL OR cookie_id NOT IN (SELECT cookie_id FROM erased) GROUP BY 1, 2
