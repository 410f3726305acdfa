WITH adv AS (
    SELECT advertiser_id, min(advertiser_name) AS advertiser_name, count(DISTINCT campaign_id) AS campaigns
    FROM ad_catalog GROUP BY advertiser_id
)
SELECT a.advertiser_id, a.advertiser_name, a.campaigns, count(DISTINCT l.cookie_id) AS reach,
       coalesce(sum(l.impressions), 0)::BIGINT AS impressions, coalesce(sum(l.clicks), 0)::BIGINT AS clicks
FROM adv a LEFT JOIN ad_catalog c ON c.advertiser_id = a.advertiser_id
LEFT JOIN impression_log l ON l.ad_id = c.ad_id
GROUP BY a.advertiser_id, a.advertiser_name, a.campaigns
