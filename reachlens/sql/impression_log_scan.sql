SELECT ad_id, site_id, cookie_id, impressions, clicks, segments FROM impression_log
