WITH q AS (
    SELECT coalesce(segments, []::VARCHAR[]) AS segments
    FROM audience_requests
    WHERE coalesce(len(segments), 0) > 0
    ORDER BY request_id LIMIT 1
),
pairs AS (SELECT cookie_id, impressions, clicks, unnest(segments) AS segment FROM impression_log)
SELECT segment, count(DISTINCT cookie_id) AS reach, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks
FROM pairs, q
WHERE segment IS NOT NULL AND list_contains(q.segments, segment)
GROUP BY segment
