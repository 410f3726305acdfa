WITH r AS (
    SELECT ad_id, site_id, count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions
    FROM impression_log WHERE ad_id IS NOT NULL AND site_id IS NOT NULL
    GROUP BY ad_id, site_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY reach DESC, site_id ASC) AS rank
    FROM r WHERE reach > 0
)
SELECT ad_id, CAST(rank AS INTEGER) AS rank, site_id, reach, impressions FROM ranked WHERE rank <= 5
