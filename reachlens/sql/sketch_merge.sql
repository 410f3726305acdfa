SELECT ad_id, count(DISTINCT cookie_id) AS reach FROM impression_log GROUP BY ad_id
