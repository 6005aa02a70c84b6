WITH
-- include: _feeds.sql
, per_load AS (
    SELECT user_id, load_ts, count(DISTINCT (segment, tariff, date_create, date_end)) AS variants,
           any_value(segment) AS segment, any_value(tariff) AS tariff,
           any_value(date_create) AS date_create, any_value(date_end) AS date_end
    FROM cleansed_users GROUP BY user_id, load_ts
),
hashed AS (
    SELECT *, md5(coalesce(segment, '') || '||' || coalesce(tariff, '') || '||'
                  || coalesce(strftime(date_create, '%Y-%m-%d'), '') || '||'
                  || coalesce(strftime(date_end, '%Y-%m-%d'), '')) AS hash_diff
    FROM per_load WHERE variants = 1
),
starts AS (
    SELECT *, lag(hash_diff) OVER (PARTITION BY user_id ORDER BY load_ts) AS prev FROM hashed
),
versions AS (
    SELECT * FROM starts WHERE prev IS NULL OR prev <> hash_diff
)
SELECT md5(CAST(user_id AS VARCHAR)) AS hub_user_hk, load_ts AS load_dts,
       coalesce(lead(load_ts) OVER (PARTITION BY user_id ORDER BY load_ts), TIMESTAMP '9999-12-31 00:00:00')
           AS load_end_dts,
       segment, tariff, date_create, date_end, date_end IS NULL AS is_active, hash_diff,
       'cdl_ceh' AS record_source
FROM versions
