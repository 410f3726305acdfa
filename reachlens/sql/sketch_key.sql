SELECT ad_format, count(DISTINCT CAST(campaign_id AS VARCHAR)) AS campaigns FROM ad_catalog GROUP BY ad_format
