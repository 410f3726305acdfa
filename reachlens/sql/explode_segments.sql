SELECT ad_id, site_id, cookie_id, impressions, clicks, unnest(segments) AS segment FROM impression_log
