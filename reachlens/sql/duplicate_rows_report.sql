SELECT count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM impression_log)) AS exact_copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM impression_log))
       - (SELECT count(*) FROM (SELECT DISTINCT ad_id, site_id, cookie_id, impressions, clicks, segments, event_time
                                FROM impression_log)) AS redelivered
FROM impression_log
