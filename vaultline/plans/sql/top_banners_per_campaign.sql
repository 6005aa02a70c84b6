WITH
-- include: _feeds.sql
, pairs AS (
    SELECT campaign_id, banner_id, count(*) AS impressions,
           count(*) FILTER (WHERE is_clicked = 1) AS clicks,
           CAST(count(*) FILTER (WHERE is_clicked = 1) AS DOUBLE) / count(*) AS ctr
    FROM unique_shows WHERE is_clicked IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 100
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY campaign_id
                                ORDER BY ctr DESC, impressions DESC, banner_id ASC) AS INTEGER) AS rank
    FROM pairs
)
SELECT campaign_id, rank, banner_id, impressions, clicks, ctr FROM ranked WHERE rank <= 5
