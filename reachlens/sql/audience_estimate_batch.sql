WITH req AS (
    SELECT request_id,
           list_distinct(list_filter(coalesce(ads, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS ads,
           list_distinct(list_filter(coalesce(sites, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS sites,
           list_distinct(list_filter(coalesce(segments, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS segments
    FROM audience_requests
), rsel AS (
    SELECT r.request_id, l.cookie_id, l.impressions, l.clicks
    FROM req r JOIN impression_log l
      ON (l.ad_id IS NOT NULL AND list_contains(r.ads, l.ad_id))
      OR (l.site_id IS NOT NULL AND list_contains(r.sites, l.site_id))
)
SELECT r.request_id, count(DISTINCT s.cookie_id) AS reach,
       coalesce(sum(s.impressions), 0)::BIGINT AS impressions, coalesce(sum(s.clicks), 0)::BIGINT AS clicks
FROM req r LEFT JOIN rsel s USING (request_id)
GROUP BY r.request_id
