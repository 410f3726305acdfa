WITH s AS (SELECT min(segment) AS segment FROM segment_catalog),
members AS (
    SELECT DISTINCT l.cookie_id FROM impression_log l, s
    WHERE l.cookie_id IS NOT NULL AND list_contains(l.segments, s.segment)
)
SELECT l.ad_id, l.site_id,
       count(DISTINCT CASE WHEN m.cookie_id IS NOT NULL THEN l.cookie_id END) AS overlap
FROM impression_log l LEFT JOIN members m ON l.cookie_id = m.cookie_id
GROUP BY l.ad_id, l.site_id
