WITH
-- include: _feeds.sql
SELECT placement, device_type, os, count(*) AS impressions,
       count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       CAST(count(*) FILTER (WHERE is_clicked = 1) AS DOUBLE) / count(*) AS ctr
FROM unique_shows WHERE is_clicked IS NOT NULL
GROUP BY ALL
