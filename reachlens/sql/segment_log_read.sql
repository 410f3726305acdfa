WITH pairs AS (SELECT cookie_id, impressions, clicks, unnest(segments) AS segment FROM impression_log)
SELECT segment, count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks
FROM pairs GROUP BY segment
