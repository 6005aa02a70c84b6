WITH
-- include: _feeds.sql
, installs AS (
    SELECT user_id, install_timestamp,
           arg_min(source, struct_pack(f := src_file, l := src_line)) AS source
    FROM cleansed_installs GROUP BY ALL
)
SELECT CAST(install_timestamp AS DATE) AS install_date, lower(trim(source)) AS source_norm,
       count(*) AS installs, count(DISTINCT user_id) AS users
FROM installs GROUP BY ALL
