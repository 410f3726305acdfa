WITH req AS (
    SELECT request_id,
           list_distinct(list_filter(coalesce(ads, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS ads,
           list_distinct(list_filter(coalesce(sites, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS sites,
           list_distinct(list_filter(coalesce(segments, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS segments
    FROM audience_requests
),
raud AS (
    SELECT DISTINCT r.request_id, l.cookie_id
    FROM req r JOIN impression_log l
      ON (l.ad_id IS NOT NULL AND list_contains(r.ads, l.ad_id))
      OR (l.site_id IS NOT NULL AND list_contains(r.sites, l.site_id))
    WHERE l.cookie_id IS NOT NULL
),
rseg AS (
    SELECT DISTINCT r.request_id, l.cookie_id
    FROM req r JOIN impression_log l
      ON EXISTS (SELECT 1 FROM unnest(l.segments) AS t(x) WHERE x IS NOT NULL AND list_contains(r.segments, x))
    WHERE l.cookie_id IS NOT NULL
)
SELECT r.request_id,
       (SELECT count(*) FROM raud a WHERE a.request_id = r.request_id) AS reach,
       (SELECT count(*) FROM raud a WHERE a.request_id = r.request_id
          AND NOT EXISTS (SELECT 1 FROM rseg s WHERE s.request_id = a.request_id AND s.cookie_id = a.cookie_id))
           AS remaining
FROM req r
