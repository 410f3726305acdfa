WITH hit AS (
    SELECT DISTINCT c.category, l.cookie_id
    FROM impression_log l JOIN segment_catalog c ON list_contains(l.segments, c.segment)
    WHERE l.cookie_id IS NOT NULL
),
cats AS (SELECT category, count(*) AS segments FROM segment_catalog GROUP BY category)
SELECT c.category, c.segments, count(h.cookie_id) AS reach
FROM cats c LEFT JOIN hit h USING (category)
GROUP BY c.category, c.segments
