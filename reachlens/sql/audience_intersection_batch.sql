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
), raud AS (SELECT DISTINCT request_id, cookie_id FROM rsel WHERE cookie_id IS NOT NULL), rseg AS (
    SELECT DISTINCT r.request_id, l.cookie_id
    FROM req r JOIN impression_log l
      ON EXISTS (SELECT 1 FROM unnest(l.segments) AS t(x) WHERE x IS NOT NULL AND list_contains(r.segments, x))
    WHERE l.cookie_id IS NOT NULL
)
SELECT r.request_id, count(s.cookie_id) AS overlap
FROM req r LEFT JOIN (SELECT a.request_id, a.cookie_id FROM raud a JOIN rseg USING (request_id, cookie_id)) s
  USING (request_id)
GROUP BY r.request_id
