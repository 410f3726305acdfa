SELECT c.campaign_id, c.advertiser_id, count(DISTINCT l.cookie_id) AS reach,
       coalesce(sum(l.impressions), 0)::BIGINT AS impressions, coalesce(sum(l.clicks), 0)::BIGINT AS clicks
FROM ad_catalog c LEFT JOIN impression_log l ON l.ad_id = c.ad_id
GROUP BY c.campaign_id, c.advertiser_id
