WITH
-- include: _feeds.sql
, ids AS (
    SELECT user_id, load_ts FROM cleansed_users
    UNION ALL SELECT user_id, load_ts FROM cleansed_shows
    UNION ALL SELECT user_id, load_ts FROM cleansed_actions
    UNION ALL SELECT user_id, load_ts FROM cleansed_installs
)
SELECT md5(CAST(user_id AS VARCHAR)) AS hub_user_hk, user_id, min(load_ts) AS load_dts,
       'cdl_ceh' AS record_source
FROM ids WHERE user_id IS NOT NULL GROUP BY user_id
