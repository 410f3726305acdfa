SELECT ad_id, count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks,
       CASE WHEN count(DISTINCT cookie_id) > 0 THEN sum(impressions) / count(DISTINCT cookie_id) END AS frequency
FROM impression_log GROUP BY ad_id
