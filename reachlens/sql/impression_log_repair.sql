WITH ads AS (
  SELECT lower(regexp_replace(ad_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS loose, min(ad_id) AS name
  FROM ad_catalog GROUP BY 1 HAVING count(DISTINCT ad_id) = 1
), segs AS (
  SELECT lower(regexp_replace(segment, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS loose, min(segment) AS name
  FROM segment_catalog GROUP BY 1 HAVING count(DISTINCT segment) = 1
), l AS (
  SELECT row_number() OVER () AS n, * FROM impression_log
), fixed AS (
  SELECT n, list_sort(list(DISTINCT CASE WHEN raw IN (SELECT segment FROM segment_catalog) THEN raw ELSE coalesce(name, raw) END)) AS listed
  FROM (SELECT n, unnest(segments) AS raw FROM l) u
  LEFT JOIN segs ON lower(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = loose
  WHERE raw IS NOT NULL GROUP BY n
), named AS (
  SELECT CASE WHEN ad_id IN (SELECT ad_id FROM ad_catalog) THEN ad_id ELSE coalesce(name, ad_id) END AS ad_id,
         lower(regexp_replace(regexp_replace(site_id, '^[\s\p{Z}]*[hH][tT][tT][pP][sS]?://([^/?#]*).*$', '\1', 's'),
                              '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS site_id,
         cookie_id, impressions, clicks, coalesce(listed, []) AS segments, event_time, ingest_time
  FROM l LEFT JOIN fixed USING (n) LEFT JOIN ads ON lower(regexp_replace(ad_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = loose
)
SELECT ad_id, site_id, cookie_id, impressions, clicks, segments, event_time, min(ingest_time) AS ingest_time
FROM named GROUP BY ALL
