WITH
-- include: _feeds.sql
, numbered AS (
    SELECT campaign_id, is_clicked,
           row_number() OVER (PARTITION BY campaign_id, user_id ORDER BY "timestamp", banner_id, geo) AS exposure
    FROM unique_shows WHERE is_clicked IS NOT NULL
)
SELECT campaign_id, exposure, count(*) AS impressions, count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       count(*) FILTER (WHERE is_clicked = 1) / count(*) AS ctr
FROM numbered GROUP BY ALL
