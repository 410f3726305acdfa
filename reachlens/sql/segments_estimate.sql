WITH q AS (
    SELECT coalesce(segments, []::VARCHAR[]) AS segments
    FROM audience_requests
    WHERE coalesce(len(segments), 0) > 0
    ORDER BY request_id LIMIT 1
),
pairs AS (SELECT cookie_id, impressions, clicks, unnest(segments) AS segment FROM impression_log),
hit AS (SELECT pairs.* FROM pairs, q WHERE segment IS NOT NULL AND list_contains(q.segments, segment))
SELECT q.segments, count(DISTINCT hit.cookie_id) AS reach,
       coalesce(sum(hit.impressions), 0)::BIGINT AS impressions, coalesce(sum(hit.clicks), 0)::BIGINT AS clicks
FROM q LEFT JOIN hit ON true
GROUP BY q.segments
