WITH request AS (
  SELECT ads, sites FROM audience_requests
  WHERE coalesce(len(ads), 0) > 0 OR coalesce(len(sites), 0) > 0 ORDER BY request_id LIMIT 1
), cookies AS (
  SELECT cookie_id, bool_or(coalesce(list_contains(ads, ad_id), false) OR coalesce(list_contains(sites, site_id), false)) AS inside
  FROM impression_log, request WHERE cookie_id IS NOT NULL GROUP BY 1
), carried AS (
  SELECT DISTINCT cookie_id, inside, segment
  FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log) JOIN cookies USING (cookie_id) WHERE segment IS NOT NULL
), lifts AS (
  SELECT segment, ((count(*) FILTER (inside) + 1) / ((SELECT count(*) FILTER (inside) FROM cookies) + 1))
                  / ((count(*) + 1) / ((SELECT count(*) FROM cookies) + 1)) AS lift
  FROM carried GROUP BY 1
)
SELECT cookie_id, count(*) AS segment_count, exp(avg(ln(lift))) AS score
FROM carried JOIN lifts USING (segment)
WHERE NOT inside AND (SELECT count(*) FILTER (inside) FROM cookies) > 0 GROUP BY 1
