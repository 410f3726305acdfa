WITH q AS (
    SELECT coalesce(segments, []::VARCHAR[]) AS segments
    FROM audience_requests
    WHERE coalesce(len(segments), 0) > 0
    ORDER BY request_id LIMIT 1
),
hit AS (
    SELECT l.* FROM impression_log l, q
    WHERE EXISTS (SELECT 1 FROM unnest(l.segments) AS t(s) WHERE s IS NOT NULL AND list_contains(q.segments, s))
)
SELECT q.segments, count(DISTINCT hit.cookie_id) AS reach,
       coalesce(sum(hit.impressions), 0)::BIGINT AS impressions, coalesce(sum(hit.clicks), 0)::BIGINT AS clicks
FROM q LEFT JOIN hit ON true
GROUP BY q.segments
