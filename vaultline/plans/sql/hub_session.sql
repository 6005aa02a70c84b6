WITH
-- include: _feeds.sql
SELECT md5(CAST(user_id AS VARCHAR) || '||' || strftime(session_start, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(session_start) % 1000000 <> 0
                   THEN '.' || rtrim(lpad(CAST(microsecond(session_start) % 1000000 AS VARCHAR), 6, '0'), '0')
                   ELSE '' END || '+00') AS hub_session_hk,
       user_id, session_start, min(load_ts) AS load_dts, 'cdl_ceh' AS record_source
FROM cleansed_actions GROUP BY user_id, session_start
