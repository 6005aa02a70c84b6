WITH
-- include: _feeds.sql
, firsts AS (
    SELECT banner_id, campaign_id, user_id, geo, "timestamp", min(load_ts) AS load_dts
    FROM cleansed_shows GROUP BY ALL
)
SELECT md5(CAST(banner_id AS VARCHAR) || '||' || CAST(campaign_id AS VARCHAR) || '||'
           || CAST(user_id AS VARCHAR) || '||' || geo || '||'
           || strftime("timestamp", '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond("timestamp") % 1000000 <> 0
                   THEN '.' || rtrim(lpad(CAST(microsecond("timestamp") % 1000000 AS VARCHAR), 6, '0'), '0')
                   ELSE '' END || '+00') AS lnk_show_hk,
       md5(CAST(banner_id AS VARCHAR)) AS hub_banner_hk,
       md5(CAST(campaign_id AS VARCHAR)) AS hub_campaign_hk,
       md5(CAST(user_id AS VARCHAR)) AS hub_user_hk,
       md5('Россия' || '||' || geo || '||' || geo) AS hub_geo_hk,
       "timestamp" AS event_timestamp, load_dts, 'cdl_ceh' AS record_source
FROM firsts
