WITH
-- include: _feeds.sql
, counts AS (
    SELECT campaign_id, CAST("timestamp" AS DATE) AS event_date,
           count(*) AS impressions, count(*) FILTER (WHERE is_clicked = 1) AS clicks
    FROM unique_shows WHERE is_clicked IS NOT NULL
    GROUP BY ALL
),
budgets AS (
    SELECT campaign_id, arg_max(daily_budget, struct_pack(f := src_file, l := src_line)) AS daily_budget
    FROM cleansed_campaigns GROUP BY campaign_id
)
-- Ratios rounded half away from zero in exact integer arithmetic (millionths).
SELECT c.campaign_id, c.event_date, c.impressions, c.clicks, b.daily_budget,
       CAST(CAST((2 * CAST(b.daily_budget * 100 AS HUGEINT) * 10000000 + c.impressions)
                 // (2 * c.impressions) AS DECIMAL(18, 0)) * 0.000001 AS DECIMAL(15, 6)) AS cpm,
       CASE WHEN b.daily_budget IS NULL THEN NULL
            WHEN c.clicks = 0 THEN CAST(0 AS DECIMAL(15, 6))
            ELSE CAST(CAST((2 * CAST(b.daily_budget * 100 AS HUGEINT) * 10000 + c.clicks)
                           // (2 * c.clicks) AS DECIMAL(18, 0)) * 0.000001 AS DECIMAL(15, 6)) END AS cpc,
       CAST(CAST((2 * CAST(c.clicks AS HUGEINT) * 1000000 + c.impressions)
                 // (2 * c.impressions) AS DECIMAL(18, 0)) * 0.000001 AS DECIMAL(10, 6)) AS ctr
FROM counts c LEFT JOIN budgets b USING (campaign_id)
