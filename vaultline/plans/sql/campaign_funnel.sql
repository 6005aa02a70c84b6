WITH
-- include: _feeds.sql
, users AS (
    SELECT campaign_id, user_id, min("timestamp") FILTER (WHERE is_clicked = 1) AS clicked
    FROM unique_shows WHERE is_clicked IS NOT NULL GROUP BY ALL
),
acts AS (SELECT user_id, session_start, lower(trim(actions)) AS act FROM cleansed_actions),
installed AS (
    SELECT u.*, (SELECT min(install_timestamp) FROM cleansed_installs i WHERE i.user_id = u.user_id AND install_timestamp >= u.clicked) AS installed
    FROM users u
),
signed AS (
    SELECT u.*, (SELECT min(session_start) FROM acts a WHERE a.user_id = u.user_id AND act = 'регистрация' AND session_start >= u.installed) AS signed
    FROM installed u
),
ordered AS (
    SELECT u.*, (SELECT min(session_start) FROM acts a WHERE a.user_id = u.user_id AND act = 'первый заказ' AND session_start >= u.signed) AS ordered
    FROM signed u
)
SELECT campaign_id, count(*) AS shown, count(clicked) AS clicked, count(installed) AS installed,
       count(signed) AS signed_up, count(ordered) AS ordered
FROM ordered GROUP BY campaign_id
