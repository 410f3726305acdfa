WITH suspects AS (
  SELECT DISTINCT cookie_id FROM (
    SELECT cookie_id FROM impression_log WHERE cookie_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY cookie_id, date_trunc('day', event_time) HAVING sum(impressions) > 1000)
), rows AS (
  SELECT campaign_id, cookie_id, impressions, clicks, coalesce(cookie_id IN (SELECT cookie_id FROM suspects), false) AS suspect
  FROM impression_log JOIN ad_catalog USING (ad_id)
)
SELECT campaign_id, count(DISTINCT cookie_id) FILTER (NOT suspect) AS valid_cookies,
       coalesce(sum(impressions) FILTER (NOT suspect), 0)::BIGINT AS valid_impressions,
       coalesce(sum(clicks) FILTER (NOT suspect), 0)::BIGINT AS valid_clicks,
       count(DISTINCT cookie_id) FILTER (suspect) AS suspect_cookies,
       coalesce(sum(impressions) FILTER (suspect), 0)::BIGINT AS suspect_impressions,
       coalesce(sum(clicks) FILTER (suspect), 0)::BIGINT AS suspect_clicks
FROM (SELECT DISTINCT campaign_id FROM ad_catalog) LEFT JOIN rows USING (campaign_id) GROUP BY 1
