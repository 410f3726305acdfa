WITH l AS (
  SELECT row_number() OVER () AS n, ad_id, advertiser_id, cookie_id, event_time, clicks FROM impression_log JOIN ad_catalog USING (ad_id)
), path AS (
  SELECT DISTINCT c.n, c.clicks, s.ad_id
  FROM l c JOIN l s ON c.advertiser_id = s.advertiser_id AND (c.n = s.n OR (c.cookie_id = s.cookie_id
       AND s.event_time <= c.event_time AND s.event_time > c.event_time - INTERVAL 168 HOUR))
  WHERE c.clicks > 0
), shares AS (
  SELECT ad_id, sum(share) AS credit FROM (SELECT ad_id, clicks / count(*) OVER (PARTITION BY n) AS share FROM path) GROUP BY 1
), own AS (SELECT ad_id, sum(clicks)::BIGINT AS clicks FROM l WHERE clicks > 0 GROUP BY 1)
SELECT ad_id, advertiser_id, coalesce(clicks, 0) AS clicks, coalesce(credit, 0)::DOUBLE AS credit
FROM ad_catalog LEFT JOIN own USING (ad_id) LEFT JOIN shares USING (ad_id)
