WITH r AS (
    SELECT ad_id, cookie_id, impressions, clicks,
           epoch_us(event_time) - (epoch_us(event_time) % 3600000000) AS start_us, epoch_us(ingest_time) AS ingest_us
    FROM impression_log WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT ad_id, make_timestamptz(start_us) AS window_start, count(DISTINCT cookie_id) AS reach,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM r WHERE ingest_us < start_us + 3 * 3600000000
GROUP BY 1, 2
