-- Typed and cleansed feeds (DuckDB). A cell is missing when NULL, '' or 'NA'.
shows_raw AS (
    SELECT *, CAST(substr(src_file, 1, 10) AS DATE) AS delivery_date
    FROM banner_shows
),
shows_typed AS (
    SELECT
        src_file, src_line, delivery_date,
        CAST(delivery_date AS TIMESTAMP) + INTERVAL 3 HOUR AS load_ts,
        CASE WHEN regexp_matches(banner_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(banner_id, '[0-9]+') AS INTEGER) END AS t_banner_id,
        CASE WHEN regexp_matches(campaign_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(campaign_id, '[0-9]+') AS INTEGER) END AS t_campaign_id,
        CASE WHEN regexp_matches(user_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(user_id, '[0-9]+') AS BIGINT) END AS t_user_id,
        CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
             THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS t_timestamp,
        CASE WHEN regexp_matches(is_clicked, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(is_clicked, '[0-9]+') AS SMALLINT) END AS t_is_clicked,
        banner_id, campaign_id, user_id, "timestamp", is_clicked,
        CASE WHEN placement IN ('', 'NA') THEN NULL ELSE placement END AS t_placement,
        CASE WHEN device_type IN ('', 'NA') THEN NULL ELSE device_type END AS t_device_type,
        CASE WHEN os IN ('', 'NA') THEN NULL ELSE os END AS t_os,
        CASE WHEN geo IN ('', 'NA') THEN NULL ELSE geo END AS t_geo
    FROM shows_raw
),
shows_checked AS (
    SELECT *,
        coalesce(
            CASE WHEN coalesce(banner_id, '') NOT IN ('', 'NA') AND t_banner_id IS NULL THEN 'banner_id' END,
            CASE WHEN coalesce(campaign_id, '') NOT IN ('', 'NA') AND t_campaign_id IS NULL THEN 'campaign_id' END,
            CASE WHEN coalesce(user_id, '') NOT IN ('', 'NA') AND t_user_id IS NULL THEN 'user_id' END,
            CASE WHEN coalesce("timestamp", '') NOT IN ('', 'NA') AND t_timestamp IS NULL THEN 'timestamp' END,
            CASE WHEN coalesce(is_clicked, '') NOT IN ('', 'NA') AND t_is_clicked IS NULL THEN 'is_clicked' END
        ) AS failing
    FROM shows_typed
),
staged_shows AS (
    SELECT src_file, src_line, t_banner_id AS banner_id, t_campaign_id AS campaign_id,
           t_user_id AS user_id, t_timestamp AS "timestamp", t_placement AS placement,
           t_device_type AS device_type, t_os AS os, t_geo AS geo, t_is_clicked AS is_clicked,
           load_ts
    FROM shows_checked WHERE failing IS NULL
),
cleansed_shows AS (
    SELECT * FROM staged_shows
    WHERE banner_id IS NOT NULL AND campaign_id IS NOT NULL AND user_id IS NOT NULL
      AND "timestamp" IS NOT NULL AND geo IS NOT NULL AND os IS NOT NULL
),
actions_typed AS (
    SELECT src_file, src_line,
        CAST(CAST(substr(src_file, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 3 HOUR AS load_ts,
        user_id AS r_user_id, session_start AS r_session_start,
        CASE WHEN regexp_matches(user_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(user_id, '[0-9]+') AS BIGINT) END AS user_id,
        CASE WHEN regexp_matches(session_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
             THEN timezone('UTC', TRY_CAST(session_start AS TIMESTAMPTZ)) END AS session_start,
        CASE WHEN actions IN ('', 'NA') THEN NULL ELSE actions END AS actions
    FROM banner_actions
),
staged_actions AS (
    SELECT src_file, src_line, user_id, session_start, actions, load_ts FROM actions_typed
    WHERE NOT (coalesce(r_user_id, '') NOT IN ('', 'NA') AND user_id IS NULL)
      AND NOT (coalesce(r_session_start, '') NOT IN ('', 'NA') AND session_start IS NULL)
),
cleansed_actions AS (
    SELECT * FROM staged_actions WHERE user_id IS NOT NULL AND session_start IS NOT NULL
),
installs_typed AS (
    SELECT src_file, src_line,
        CAST(CAST(substr(src_file, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 3 HOUR AS load_ts,
        CASE WHEN regexp_matches(user_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(user_id, '[0-9]+') AS BIGINT) END AS user_id,
        CASE WHEN regexp_matches(install_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
             THEN timezone('UTC', TRY_CAST(install_timestamp AS TIMESTAMPTZ)) END AS install_timestamp,
        CASE WHEN source IN ('', 'NA') THEN NULL ELSE source END AS source
    FROM app_installs
),
staged_installs AS (
    SELECT src_file, src_line, user_id, install_timestamp, source, load_ts FROM installs_typed
    WHERE user_id IS NOT NULL AND install_timestamp IS NOT NULL AND source IS NOT NULL
),
cleansed_installs AS (SELECT * FROM staged_installs),
users_typed AS (
    SELECT src_file, src_line,
        CAST(CAST(substr(src_file, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 3 HOUR AS load_ts,
        user_id AS r_user_id, date_create AS r_date_create,
        CASE WHEN regexp_matches(user_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(user_id, '[0-9]+') AS BIGINT) END AS user_id,
        CASE WHEN segment IN ('', 'NA') THEN NULL ELSE segment END AS segment,
        CASE WHEN tariff IN ('', 'NA') THEN NULL ELSE tariff END AS tariff,
        CASE WHEN regexp_matches(date_create, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN TRY_CAST(date_create AS DATE) END AS date_create,
        CASE WHEN regexp_matches(date_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN TRY_CAST(date_end AS DATE) END AS date_end
    FROM ad_users
),
staged_users AS (
    SELECT src_file, src_line, user_id, segment, tariff, date_create, date_end, load_ts FROM users_typed
    WHERE NOT (coalesce(r_user_id, '') NOT IN ('', 'NA') AND user_id IS NULL)
      AND NOT (coalesce(r_date_create, '') NOT IN ('', 'NA') AND date_create IS NULL)
),
cleansed_users AS (SELECT * FROM staged_users WHERE user_id IS NOT NULL),
banners_typed AS (
    SELECT src_file, src_line,
        CAST(CAST(substr(src_file, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 3 HOUR AS load_ts,
        banner_id AS r_banner_id,
        CASE WHEN regexp_matches(banner_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(banner_id, '[0-9]+') AS INTEGER) END AS banner_id,
        CASE WHEN creative_type IN ('', 'NA') THEN NULL ELSE creative_type END AS creative_type,
        CASE WHEN message IN ('', 'NA') THEN NULL ELSE message END AS message,
        CASE WHEN size IN ('', 'NA') THEN NULL ELSE size END AS size,
        CASE WHEN target_audience_segment IN ('', 'NA') THEN NULL ELSE target_audience_segment END
            AS target_audience_segment
    FROM ad_banners
),
staged_banners AS (
    SELECT src_file, src_line, banner_id, creative_type, message, size, target_audience_segment, load_ts
    FROM banners_typed WHERE NOT (coalesce(r_banner_id, '') NOT IN ('', 'NA') AND banner_id IS NULL)
),
cleansed_banners AS (SELECT * FROM staged_banners WHERE banner_id IS NOT NULL),
campaigns_typed AS (
    SELECT src_file, src_line,
        CAST(CAST(substr(src_file, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 3 HOUR AS load_ts,
        CASE WHEN regexp_matches(campaign_id, '^\s*[0-9]+(\.0)?\s*$')
             THEN TRY_CAST(regexp_extract(campaign_id, '[0-9]+') AS INTEGER) END AS campaign_id,
        CASE WHEN regexp_matches(daily_budget, '^-?[0-9]+(\.[0-9]{1,2})?$')
             THEN TRY_CAST(daily_budget AS DECIMAL(12, 2)) END AS daily_budget,
        CASE WHEN regexp_matches(start_date, '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
             THEN CAST(try_strptime(start_date, '%d.%m.%Y') AS DATE) END AS start_date,
        CASE WHEN regexp_matches(end_date, '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
             THEN CAST(try_strptime(end_date, '%d.%m.%Y') AS DATE) END AS end_date
    FROM ad_campaigns
),
staged_campaigns AS (
    SELECT src_file, src_line, campaign_id, daily_budget, start_date, end_date, load_ts
    FROM campaigns_typed
    WHERE campaign_id IS NOT NULL AND daily_budget IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL
),
cleansed_campaigns AS (SELECT * FROM staged_campaigns),
unique_shows_all AS (
    SELECT banner_id, campaign_id, user_id, geo, "timestamp",
           arg_min(struct_pack(placement := placement, device_type := device_type, os := os,
                               is_clicked := is_clicked), struct_pack(f := src_file, l := src_line)) AS a
    FROM cleansed_shows
    GROUP BY ALL
),
unique_shows AS (
    SELECT banner_id, campaign_id, user_id, geo, "timestamp", a.placement AS placement,
           a.device_type AS device_type, a.os AS os, a.is_clicked AS is_clicked
    FROM unique_shows_all
)
