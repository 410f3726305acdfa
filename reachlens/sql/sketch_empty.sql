SELECT ad_id, site_id, true AS is_empty, CAST(0 AS BIGINT) AS reach
FROM impression_log
GROUP BY ad_id, site_id
HAVING count(cookie_id) = 0
