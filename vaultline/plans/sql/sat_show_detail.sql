WITH
-- include: _feeds.sql
, hashed AS (
    SELECT *, md5(coalesce(placement, '') || '||' || coalesce(device_type, '') || '||' || coalesce(os, '')
                  || '||' || CAST(is_clicked AS VARCHAR)) AS hash_diff,
           md5(CAST(banner_id AS VARCHAR) || '||' || CAST(campaign_id AS VARCHAR) || '||'
               || CAST(user_id AS VARCHAR) || '||' || geo || '||'
               || strftime("timestamp", '%Y-%m-%d %H:%M:%S')
               || CASE WHEN microsecond("timestamp") % 1000000 <> 0
                       THEN '.' || rtrim(lpad(CAST(microsecond("timestamp") % 1000000 AS VARCHAR), 6, '0'), '0')
                       ELSE '' END || '+00') AS lnk_show_hk
    FROM cleansed_shows WHERE is_clicked IS NOT NULL
),
picked AS (
    SELECT lnk_show_hk, load_ts,
           arg_min(struct_pack(p := placement, d := device_type, o := os, c := is_clicked), hash_diff) AS a,
           min(hash_diff) AS hash_diff
    FROM hashed GROUP BY lnk_show_hk, load_ts
)
SELECT lnk_show_hk, load_ts AS load_dts, a.p AS placement, a.d AS device_type, a.o AS os,
       a.c = 1 AS is_clicked, hash_diff, 'cdl_ceh' AS record_source
FROM picked
