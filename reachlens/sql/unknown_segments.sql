WITH listed AS (
    SELECT cookie_id, unnest(list_distinct(list_filter(segments, lambda x: x IS NOT NULL))) AS segment,
           row_number() OVER () AS rid
    FROM impression_log
),
u AS (SELECT * FROM listed WHERE segment NOT IN (SELECT segment FROM segment_catalog))
SELECT u.segment, count(*) AS rows, count(DISTINCT u.cookie_id) AS cookies,
       min(c.segment) AS catalog_segment
FROM u LEFT JOIN segment_catalog c ON lower(trim(u.segment)) = lower(trim(c.segment))
GROUP BY u.segment
