WITH
-- include: _feeds.sql
, latest AS (
    SELECT campaign_id,
           arg_max(struct_pack(b := daily_budget, s := start_date, e := end_date),
                   struct_pack(f := src_file, l := src_line)) AS v
    FROM cleansed_campaigns GROUP BY campaign_id
),
flat AS (
    SELECT campaign_id, v.b AS daily_budget, v.s AS start_date, v.e AS end_date FROM latest
)
SELECT campaign_id, daily_budget, start_date, end_date,
       CAST(daily_budget * (date_diff('day', start_date, end_date) + 1) AS DECIMAL(15, 2)) AS total_budget,
       CASE WHEN start_date <= DATE '2024-03-31' AND DATE '2024-03-31' <= end_date THEN 'active'
            WHEN DATE '2024-03-31' > end_date THEN 'completed' ELSE 'draft' END AS status,
       CAST(CASE WHEN start_date <= DATE '2024-03-31' AND DATE '2024-03-31' <= end_date
                 THEN date_diff('day', DATE '2024-03-31', end_date) + 1 ELSE 0 END AS INTEGER) AS days_left
FROM flat
