WITH
-- include: _feeds.sql
, audience AS (SELECT DISTINCT campaign_id, user_id FROM unique_shows_all),
sizes AS (SELECT campaign_id, count(*) AS users FROM audience GROUP BY ALL),
pairs AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id GROUP BY ALL
)
SELECT campaign_a, campaign_b, shared_users, a.users AS users_a, b.users AS users_b,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM pairs JOIN sizes a ON a.campaign_id = campaign_a JOIN sizes b ON b.campaign_id = campaign_b
