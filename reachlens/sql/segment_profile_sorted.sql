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
),
a AS (SELECT DISTINCT cookie_id FROM sel WHERE cookie_id IS NOT NULL),
pairs AS (SELECT DISTINCT cookie_id, segment FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log))
SELECT pairs.segment, count(DISTINCT a.cookie_id) AS overlap
FROM pairs LEFT JOIN a ON pairs.cookie_id = a.cookie_id
GROUP BY pairs.segment
ORDER BY segment ASC NULLS FIRST
