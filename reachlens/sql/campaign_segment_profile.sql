WITH pairs AS (SELECT DISTINCT cookie_id, segment FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log)),
segs AS (SELECT DISTINCT segment FROM pairs),
camps AS (SELECT DISTINCT campaign_id FROM ad_catalog),
aud AS (
    SELECT DISTINCT c.campaign_id, l.cookie_id
    FROM ad_catalog c JOIN impression_log l ON l.ad_id = c.ad_id WHERE l.cookie_id IS NOT NULL
),
hits AS (
    SELECT a.campaign_id, p.segment, count(*) AS overlap
    FROM aud a JOIN pairs p ON a.cookie_id = p.cookie_id GROUP BY a.campaign_id, p.segment
)
SELECT c.campaign_id, s.segment, coalesce(h.overlap, 0) AS overlap
FROM camps c CROSS JOIN segs s
LEFT JOIN hits h ON h.campaign_id = c.campaign_id AND h.segment IS NOT DISTINCT FROM s.segment
