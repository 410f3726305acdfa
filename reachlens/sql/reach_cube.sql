SELECT ad_id, site_id, grouping(ad_id) = 1 AS all_ads, grouping(site_id) = 1 AS all_sites,
       count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM impression_log
GROUP BY CUBE (ad_id, site_id)
