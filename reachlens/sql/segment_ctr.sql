WITH pairs AS (SELECT impressions, clicks, unnest(segments) AS segment FROM impression_log),
s AS (SELECT segment, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks FROM pairs GROUP BY segment)
SELECT segment, impressions, clicks,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions END AS ctr
FROM s
