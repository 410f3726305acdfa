WITH per AS (
    SELECT ad_id, count(*) AS rows, sum(impressions)::BIGINT AS impressions
    FROM impression_log WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ad_catalog)
    GROUP BY ad_id
)
SELECT p.ad_id, p.rows, p.impressions, c.ad_id AS catalog_ad_id
FROM per p LEFT JOIN ad_catalog c ON lower(p.ad_id) = lower(c.ad_id)
