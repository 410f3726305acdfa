WITH aud AS (
    SELECT DISTINCT c.ad_id, l.cookie_id
    FROM ad_catalog c JOIN impression_log l ON l.ad_id = c.ad_id WHERE l.cookie_id IS NOT NULL
),
hits AS (
    SELECT x.ad_id AS ad_a, y.ad_id AS ad_b, count(*) AS overlap
    FROM aud x JOIN aud y ON x.cookie_id = y.cookie_id AND x.ad_id < y.ad_id GROUP BY 1, 2
)
SELECT a.campaign_id, a.ad_id AS ad_a, b.ad_id AS ad_b, coalesce(h.overlap, 0) AS overlap
FROM ad_catalog a JOIN ad_catalog b ON a.campaign_id = b.campaign_id AND a.ad_id < b.ad_id
LEFT JOIN hits h ON h.ad_a = a.ad_id AND h.ad_b = b.ad_id
