WITH
-- include: _feeds.sql
, per_user AS (
    SELECT campaign_id, user_id, count(*) AS shows_per_user FROM unique_shows GROUP BY ALL
)
SELECT campaign_id, shows_per_user, count(*) AS users FROM per_user GROUP BY ALL
