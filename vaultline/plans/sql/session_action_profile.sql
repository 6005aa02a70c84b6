WITH
-- include: _feeds.sql
SELECT user_id, session_start, count(*) AS action_rows,
       CAST(count(DISTINCT CASE WHEN lower(trim(actions)) <> '' THEN lower(trim(actions)) END) AS INTEGER)
           AS action_kinds,
       coalesce(bool_or(lower(trim(actions)) = 'регистрация'), false) AS has_signup
FROM cleansed_actions GROUP BY ALL
