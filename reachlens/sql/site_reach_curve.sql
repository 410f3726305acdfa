WITH ad AS (
    SELECT ad_id FROM impression_log WHERE ad_id IS NOT NULL
    GROUP BY ad_id ORDER BY count(*) DESC, ad_id LIMIT 1
),
pairs AS (
    SELECT DISTINCT l.site_id, l.cookie_id FROM impression_log l JOIN ad USING (ad_id)
    WHERE l.site_id IS NOT NULL AND l.cookie_id IS NOT NULL
),
ranked AS (
    SELECT site_id, count(*) AS site_reach,
           row_number() OVER (ORDER BY count(*) DESC, site_id ASC) AS rank
    FROM pairs GROUP BY site_id
),
first AS (SELECT p.cookie_id, min(r.rank) AS rank FROM pairs p JOIN ranked r USING (site_id) GROUP BY p.cookie_id),
gain AS (SELECT rank, count(*) AS g FROM first GROUP BY rank)
SELECT CAST(r.rank AS INTEGER) AS rank, r.site_id, r.site_reach,
       CAST(sum(coalesce(g.g, 0)) OVER (ORDER BY r.rank) AS BIGINT) AS cumulative_reach
FROM ranked r LEFT JOIN gain g USING (rank)
