WITH pairs AS (SELECT DISTINCT cookie_id, segment FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log)),
segs AS (SELECT DISTINCT segment FROM pairs WHERE segment IS NOT NULL),
m AS (SELECT cookie_id, segment FROM pairs WHERE cookie_id IS NOT NULL AND segment IS NOT NULL),
hits AS (
    SELECT x.segment AS segment_a, y.segment AS segment_b, count(*) AS overlap
    FROM m x JOIN m y ON x.cookie_id = y.cookie_id AND x.segment < y.segment
    GROUP BY 1, 2
)
SELECT a.segment AS segment_a, b.segment AS segment_b, coalesce(h.overlap, 0) AS overlap
FROM segs a JOIN segs b ON a.segment < b.segment
LEFT JOIN hits h ON h.segment_a = a.segment AND h.segment_b = b.segment
