SELECT site_id, count(DISTINCT cookie_id) AS reach FROM impression_log GROUP BY site_id
