WITH
-- include: _feeds.sql
, hashed AS (
    SELECT *, md5(coalesce(placement, '') || '||' || coalesce(device_type, '') || '||' || coalesce(os, '')
                  || '||' || CAST(is_clicked AS VARCHAR)) AS hash_diff
    FROM cleansed_shows WHERE is_clicked IS NOT NULL
),
detail AS (
    SELECT campaign_id, CAST("timestamp" AS DATE) AS event_date, arg_min(is_clicked, hash_diff) AS is_clicked
    FROM hashed GROUP BY banner_id, campaign_id, user_id, geo, "timestamp", load_ts
)
SELECT md5(CAST(campaign_id AS VARCHAR)) AS hub_campaign_hk, campaign_id, event_date,
       count(*) AS impressions, count(*) FILTER (WHERE is_clicked = 1) AS clicks
FROM detail GROUP BY campaign_id, event_date
