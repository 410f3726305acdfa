WITH r AS (
  SELECT request_id, ads, sites, list_filter(coalesce(segments, []), lambda x: x IS NOT NULL) AS segs FROM audience_requests
), a AS (
  SELECT r.request_id, l.cookie_id, sum(impressions) AS impressions, sum(clicks) AS clicks
  FROM r JOIN impression_log l ON coalesce(list_contains(ads, ad_id), false) OR coalesce(list_contains(sites, site_id), false)
  GROUP BY ALL
), s AS (
  SELECT DISTINCT r.request_id, l.cookie_id FROM r JOIN impression_log l ON list_has_any(l.segments, segs) WHERE cookie_id IS NOT NULL
), sizes AS (
  SELECT request_id, count(*) AS segments_reach FROM s GROUP BY 1
), totals AS (
  SELECT a.request_id, count(a.cookie_id) AS audience_reach, count(s.cookie_id) AS overlap,
         sum(impressions) AS impressions, sum(clicks) AS clicks
  FROM a LEFT JOIN s ON a.request_id = s.request_id AND a.cookie_id = s.cookie_id GROUP BY 1
)
SELECT request_id, coalesce(audience_reach, 0) AS audience_reach, coalesce(segments_reach, 0) AS segments_reach,
       coalesce(overlap, 0) AS overlap, coalesce(impressions, 0)::BIGINT AS impressions, coalesce(clicks, 0)::BIGINT AS clicks
FROM r LEFT JOIN totals USING (request_id) LEFT JOIN sizes USING (request_id)
