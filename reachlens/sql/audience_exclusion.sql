WITH p AS (
    SELECT coalesce(ads, []::VARCHAR[]) AS ads, coalesce(sites, []::VARCHAR[]) AS sites
    FROM audience_requests
    WHERE coalesce(len(ads), 0) > 0 OR coalesce(len(sites), 0) > 0
    ORDER BY request_id LIMIT 1
),
q AS (
    SELECT coalesce(segments, []::VARCHAR[]) AS segments
    FROM audience_requests
    WHERE coalesce(len(segments), 0) > 0
    ORDER BY request_id LIMIT 1
),
a AS (
    SELECT DISTINCT l.cookie_id FROM impression_log l, p
    WHERE l.cookie_id IS NOT NULL
      AND ((l.ad_id IS NOT NULL AND list_contains(p.ads, l.ad_id))
        OR (l.site_id IS NOT NULL AND list_contains(p.sites, l.site_id)))
),
s AS (
    SELECT DISTINCT l.cookie_id FROM impression_log l, q
    WHERE l.cookie_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM unnest(l.segments) AS t(x) WHERE x IS NOT NULL AND list_contains(q.segments, x))
)
SELECT p.ads, p.sites, q.segments,
       (SELECT count(*) FROM a) AS reach,
       (SELECT count(*) FROM a WHERE cookie_id NOT IN (SELECT cookie_id FROM s)) AS remaining
FROM p, q
