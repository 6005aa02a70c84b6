WITH
-- include: _feeds.sql
SELECT campaign_id, CAST("timestamp" AS DATE) AS event_date, count(DISTINCT user_id) AS reach,
       count(*) AS impressions, CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS frequency
FROM unique_shows
GROUP BY ALL
