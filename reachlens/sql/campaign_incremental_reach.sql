WITH reached AS (
    SELECT DISTINCT c.advertiser_id, c.campaign_id, l.cookie_id
    FROM ad_catalog c JOIN impression_log l ON l.ad_id = c.ad_id WHERE l.cookie_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id, cookie_id) AS campaigns FROM reached
)
SELECT c.advertiser_id, c.campaign_id, count(r.cookie_id) AS reach,
       count(r.cookie_id) FILTER (WHERE r.campaigns = 1) AS incremental_reach
FROM (SELECT DISTINCT advertiser_id, campaign_id FROM ad_catalog) c
LEFT JOIN counted r ON r.advertiser_id = c.advertiser_id AND r.campaign_id = c.campaign_id
GROUP BY c.advertiser_id, c.campaign_id
