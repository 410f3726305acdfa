WITH p AS (
    SELECT coalesce(ads, []::VARCHAR[]) AS ads, coalesce(sites, []::VARCHAR[]) AS sites
    FROM audience_requests
    WHERE coalesce(len(ads), 0) > 0 OR coalesce(len(sites), 0) > 0
    ORDER BY request_id LIMIT 1
),
sel AS (
    SELECT l.* FROM impression_log l, p
    WHERE (l.ad_id IS NOT NULL AND list_contains(p.ads, l.ad_id))
       OR (l.site_id IS NOT NULL AND list_contains(p.sites, l.site_id))
)
SELECT p.ads, p.sites, count(DISTINCT sel.cookie_id) AS reach,
       coalesce(sum(sel.impressions), 0)::BIGINT AS impressions, coalesce(sum(sel.clicks), 0)::BIGINT AS clicks
FROM p LEFT JOIN sel ON true
GROUP BY p.ads, p.sites
