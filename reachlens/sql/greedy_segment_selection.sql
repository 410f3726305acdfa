WITH RECURSIVE pairs AS (
    SELECT DISTINCT cookie_id, segment
    FROM (SELECT cookie_id, unnest(segments) AS segment FROM impression_log)
    WHERE cookie_id IS NOT NULL AND segment IS NOT NULL
),
steps(step, picked, segment, added, covered) AS (
    SELECT 0, []::VARCHAR[], NULL::VARCHAR, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT s.step + 1, list_append(s.picked, b.segment), b.segment, b.added, s.covered + b.added
    FROM steps s, LATERAL (
        SELECT p.segment, count(*)::BIGINT AS added
        FROM pairs p
        WHERE NOT list_contains(s.picked, p.segment)
          AND p.cookie_id NOT IN (SELECT q.cookie_id FROM pairs q WHERE list_contains(s.picked, q.segment))
        GROUP BY p.segment
        ORDER BY added DESC, p.segment
        LIMIT 1
    ) b
    WHERE s.step < 5 AND b.added > 0
)
SELECT CAST(step AS INTEGER) AS step, segment, added, covered FROM steps WHERE step > 0
