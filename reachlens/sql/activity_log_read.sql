SELECT ad_id, site_id, count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks
FROM impression_log GROUP BY ad_id, site_id
