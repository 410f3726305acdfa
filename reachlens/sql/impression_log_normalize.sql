SELECT coalesce(ad_id, '') AS ad_id, coalesce(site_id, '') AS site_id, coalesce(cookie_id, '') AS cookie_id,
       impressions, clicks, coalesce(segments, []::VARCHAR[]) AS segments
FROM impression_log
