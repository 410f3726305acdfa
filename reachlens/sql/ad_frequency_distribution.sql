WITH f AS (
    SELECT ad_id, cookie_id, coalesce(sum(impressions), 0) AS freq
    FROM impression_log WHERE ad_id IS NOT NULL AND cookie_id IS NOT NULL
    GROUP BY ad_id, cookie_id
)
SELECT ad_id, CAST(CASE WHEN freq <= 0 THEN 0 WHEN freq >= 10 THEN 10 ELSE freq END AS INTEGER) AS frequency,
       count(*) AS cookies
FROM f GROUP BY 1, 2
