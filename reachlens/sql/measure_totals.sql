SELECT sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks FROM impression_log
