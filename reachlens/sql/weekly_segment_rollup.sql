WITH pairs AS (
    SELECT CAST(date_trunc('week', CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
           cookie_id, impressions, clicks, unnest(segments) AS segment
    FROM impression_log WHERE event_time IS NOT NULL
)
SELECT week_start, segment, count(DISTINCT cookie_id) AS reach,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM pairs GROUP BY week_start, segment
