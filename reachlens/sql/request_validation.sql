WITH req AS (
    SELECT request_id,
           list_distinct(list_filter(coalesce(ads, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS ads,
           list_distinct(list_filter(coalesce(sites, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS sites,
           list_distinct(list_filter(coalesce(segments, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS segments,
           coalesce(len(ads), 0) = 0 AND coalesce(len(sites), 0) = 0 AS no_lists
    FROM audience_requests
),
bad_ads AS (
    SELECT request_id, list_sort(list(ad)) AS unknown_ads
    FROM (SELECT request_id, unnest(ads) AS ad FROM req)
    WHERE ad NOT IN (SELECT ad_id FROM ad_catalog)
    GROUP BY request_id
),
bad_segments AS (
    SELECT request_id, list_sort(list(seg)) AS unknown_segments
    FROM (SELECT request_id, unnest(segments) AS seg FROM req)
    WHERE seg NOT IN (SELECT segment FROM segment_catalog)
    GROUP BY request_id
)
SELECT r.request_id,
       coalesce(a.unknown_ads, []::VARCHAR[]) AS unknown_ads,
       coalesce(s.unknown_segments, []::VARCHAR[]) AS unknown_segments,
       r.no_lists AS empty_request,
       (a.request_id IS NULL AND s.request_id IS NULL AND NOT r.no_lists) AS valid
FROM req r
LEFT JOIN bad_ads a USING (request_id)
LEFT JOIN bad_segments s USING (request_id)
