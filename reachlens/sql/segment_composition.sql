WITH p AS (
    SELECT coalesce(ads, []::VARCHAR[]) AS ads, coalesce(sites, []::VARCHAR[]) AS sites
    FROM audience_requests
    WHERE coalesce(len(ads), 0) > 0 OR coalesce(len(sites), 0) > 0
    ORDER BY request_id LIMIT 1
),
a AS (
    SELECT DISTINCT l.cookie_id FROM impression_log l, p
    WHERE l.cookie_id IS NOT NULL
      AND ((l.ad_id IS NOT NULL AND list_contains(p.ads, l.ad_id))
        OR (l.site_id IS NOT NULL AND list_contains(p.sites, l.site_id)))
),
pairs AS (SELECT DISTINCT cookie_id, segment FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log)),
m AS (SELECT * FROM pairs WHERE cookie_id IS NOT NULL AND segment IS NOT NULL),
sizes AS (
    SELECT m.segment, count(*) AS s_size, count(a.cookie_id) AS overlap
    FROM m LEFT JOIN a ON m.cookie_id = a.cookie_id GROUP BY m.segment
),
t AS (SELECT count(DISTINCT cookie_id) AS n FROM impression_log),
an AS (SELECT count(*) AS n FROM a)
SELECT s.segment, s.overlap,
       CASE WHEN an.n > 0 THEN s.overlap / an.n END AS share,
       s.s_size / t.n AS base_share,
       CASE WHEN an.n > 0 THEN 100.0 * (s.overlap / an.n) / (s.s_size / t.n) END AS index
FROM sizes s, t, an
