WITH
-- include: _feeds.sql
SELECT CAST(substr(src_file, 1, 10) AS DATE) AS delivery_date,
       CAST(date_diff('day', CAST("timestamp" AS DATE), CAST(substr(src_file, 1, 10) AS DATE)) AS INTEGER)
           AS lag_days,
       count(*) AS show_rows
FROM staged_shows WHERE "timestamp" IS NOT NULL
GROUP BY ALL
