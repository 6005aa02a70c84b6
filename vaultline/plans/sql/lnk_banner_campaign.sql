WITH
-- include: _feeds.sql
SELECT md5(CAST(banner_id AS VARCHAR) || '||' || CAST(campaign_id AS VARCHAR)) AS lnk_banner_campaign_hk,
       md5(CAST(banner_id AS VARCHAR)) AS hub_banner_hk, md5(CAST(campaign_id AS VARCHAR)) AS hub_campaign_hk,
       min(load_ts) AS load_dts, 'cdl_ceh' AS record_source
FROM cleansed_shows GROUP BY banner_id, campaign_id
