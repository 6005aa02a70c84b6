WITH
-- include: _feeds.sql
, installs AS (
    SELECT user_id, install_timestamp,
           arg_min(source, struct_pack(f := src_file, l := src_line)) AS source
    FROM cleansed_installs GROUP BY ALL
),
credited AS (
    SELECT i.*, s.banner_id, s.campaign_id, s."timestamp" AS click_ts
    FROM installs i LEFT JOIN unique_shows s
      ON s.user_id = i.user_id AND s.is_clicked = 1 AND s."timestamp" <= i.install_timestamp
         AND lower(trim(i.source)) = 'баннер'
)
SELECT user_id, install_timestamp, source, banner_id, campaign_id, click_ts FROM credited
QUALIFY row_number() OVER (PARTITION BY user_id, install_timestamp ORDER BY click_ts DESC NULLS LAST, banner_id, campaign_id) = 1
