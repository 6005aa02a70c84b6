WITH feeds AS (
    SELECT 'Fct_banners_show' AS feed, src_file, src_line,
           to_json([banner_id, campaign_id, user_id, "timestamp", placement, device_type, os, geo, is_clicked]) AS body
    FROM banner_shows
    UNION ALL SELECT 'Fct_actions', src_file, src_line, to_json([user_id, session_start, actions]) FROM banner_actions
    UNION ALL SELECT 'Installs', src_file, src_line, to_json([user_id, install_timestamp, source]) FROM app_installs
    UNION ALL SELECT 'CD_user', src_file, src_line, to_json([user_id, segment, tariff, date_create, date_end]) FROM ad_users
    UNION ALL SELECT 'CD_banner', src_file, src_line,
           to_json([banner_id, creative_type, message, size, target_audience_segment]) FROM ad_banners
    UNION ALL SELECT 'CD_campaign', src_file, src_line,
           to_json([campaign_id, daily_budget, start_date, end_date]) FROM ad_campaigns
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, body ORDER BY src_file, src_line) AS n,
           first_value(src_file) OVER (PARTITION BY feed, body ORDER BY src_file, src_line) AS first_file
    FROM feeds
)
SELECT feed, count(*) AS rows,
       count(*) FILTER (WHERE n > 1 AND src_file = first_file) AS repeats_same_file,
       count(*) FILTER (WHERE n > 1 AND src_file <> first_file) AS repeats_other_file
FROM ranked GROUP BY feed
