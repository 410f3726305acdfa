WITH r AS (
    SELECT ad_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, cookie_id, impressions
    FROM impression_log WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (SELECT DISTINCT ad_id, day FROM r)
SELECT d.ad_id, d.day, count(DISTINCT r.cookie_id) AS reach, sum(r.impressions)::BIGINT AS impressions
FROM days d JOIN r ON r.ad_id = d.ad_id AND r.day <= d.day
GROUP BY d.ad_id, d.day
