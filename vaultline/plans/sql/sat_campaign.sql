WITH
-- include: _feeds.sql
, per_load AS (
    SELECT campaign_id, load_ts, count(DISTINCT (daily_budget, start_date, end_date)) AS variants,
           any_value(daily_budget) AS daily_budget, any_value(start_date) AS start_date,
           any_value(end_date) AS end_date
    FROM cleansed_campaigns GROUP BY campaign_id, load_ts
),
hashed AS (
    SELECT *, md5(CAST(daily_budget AS VARCHAR) || '||' || strftime(start_date, '%Y-%m-%d') || '||'
                  || strftime(end_date, '%Y-%m-%d')) AS hash_diff
    FROM per_load WHERE variants = 1
),
starts AS (
    SELECT *, lag(hash_diff) OVER (PARTITION BY campaign_id ORDER BY load_ts) AS prev FROM hashed
),
versions AS (SELECT * FROM starts WHERE prev IS NULL OR prev <> hash_diff)
SELECT md5(CAST(campaign_id AS VARCHAR)) AS hub_campaign_hk, load_ts AS load_dts,
       coalesce(lead(load_ts) OVER (PARTITION BY campaign_id ORDER BY load_ts), TIMESTAMP '9999-12-31 00:00:00')
           AS load_end_dts,
       CAST(daily_budget AS DECIMAL(15, 2)) AS daily_budget,
       CAST(daily_budget * (date_diff('day', start_date, end_date) + 1) AS DECIMAL(15, 2)) AS total_budget,
       start_date, end_date,
       CASE WHEN start_date <= CAST(load_ts AS DATE) AND CAST(load_ts AS DATE) <= end_date THEN 'active'
            WHEN CAST(load_ts AS DATE) > end_date THEN 'completed' ELSE 'draft' END AS status,
       hash_diff, 'cdl_ceh' AS record_source
FROM versions
