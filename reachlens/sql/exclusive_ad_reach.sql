WITH aud AS (
    SELECT DISTINCT c.ad_id, c.campaign_id, l.cookie_id
    FROM ad_catalog c JOIN impression_log l ON l.ad_id = c.ad_id WHERE l.cookie_id IS NOT NULL
),
n AS (SELECT campaign_id, cookie_id, count(*) AS ads FROM aud GROUP BY 1, 2)
SELECT c.ad_id, c.campaign_id,
       (SELECT count(*) FROM aud a WHERE a.ad_id = c.ad_id) AS reach,
       (SELECT count(*) FROM aud a JOIN n USING (campaign_id, cookie_id) WHERE a.ad_id = c.ad_id AND n.ads = 1)
           AS exclusive_reach
FROM ad_catalog c
