WITH req AS (
    SELECT request_id,
           list_distinct(list_filter(coalesce(ads, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS ads,
           list_distinct(list_filter(coalesce(sites, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS sites,
           list_distinct(list_filter(coalesce(segments, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS segments
    FROM audience_requests
),
pairs AS (SELECT cookie_id, impressions, clicks, unnest(segments) AS segment FROM impression_log),
hit AS (
    SELECT r.request_id, p.cookie_id, p.impressions, p.clicks
    FROM req r JOIN pairs p ON p.segment IS NOT NULL AND list_contains(r.segments, p.segment)
)
SELECT r.request_id, count(DISTINCT h.cookie_id) AS reach,
       coalesce(sum(h.impressions), 0)::BIGINT AS impressions, coalesce(sum(h.clicks), 0)::BIGINT AS clicks
FROM req r LEFT JOIN hit h USING (request_id)
GROUP BY r.request_id
