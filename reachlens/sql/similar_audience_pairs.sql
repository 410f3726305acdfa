WITH seen AS (
  SELECT DISTINCT ad_id, campaign_id, cookie_id FROM impression_log JOIN ad_catalog USING (ad_id) WHERE cookie_id IS NOT NULL
), sizes AS (SELECT ad_id, count(*) AS size FROM seen GROUP BY 1), pairs AS (
  SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS shared
  FROM seen a JOIN seen b ON a.cookie_id = b.cookie_id AND a.ad_id < b.ad_id AND a.campaign_id <> b.campaign_id GROUP BY 1, 2
)
SELECT ad_a, ad_b, shared, shared / (a.size + b.size - shared) AS similarity
FROM pairs JOIN sizes a ON a.ad_id = ad_a JOIN sizes b ON b.ad_id = ad_b WHERE shared / (a.size + b.size - shared) >= 0.05
