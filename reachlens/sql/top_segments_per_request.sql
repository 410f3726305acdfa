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
), raud AS (SELECT DISTINCT request_id, cookie_id FROM rsel WHERE cookie_id IS NOT NULL), pairs AS (SELECT DISTINCT cookie_id, segment FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log)),
hits AS (
    SELECT a.request_id, p.segment, count(*) AS overlap
    FROM raud a JOIN pairs p ON a.cookie_id = p.cookie_id
    WHERE p.segment IS NOT NULL
    GROUP BY a.request_id, p.segment
),
ranked AS (
    SELECT request_id, segment, overlap,
           row_number() OVER (PARTITION BY request_id ORDER BY overlap DESC, segment ASC) AS rank
    FROM hits
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, segment, overlap FROM ranked WHERE rank <= 10
