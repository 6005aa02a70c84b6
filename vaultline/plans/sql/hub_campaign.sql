WITH
-- include: _feeds.sql
, ids AS (
    SELECT campaign_id, load_ts FROM cleansed_campaigns
    UNION ALL SELECT campaign_id, load_ts FROM cleansed_shows
)
SELECT md5(CAST(campaign_id AS VARCHAR)) AS hub_campaign_hk, campaign_id, min(load_ts) AS load_dts,
       'cdl_ceh' AS record_source
FROM ids GROUP BY campaign_id
