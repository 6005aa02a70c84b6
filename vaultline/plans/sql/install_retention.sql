WITH
-- include: _feeds.sql
, cohorts AS (SELECT user_id, min(install_timestamp) AS installed FROM cleansed_installs GROUP BY user_id),
sizes AS (SELECT CAST(installed AS DATE) AS cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY ALL),
active AS (
    SELECT CAST(installed AS DATE) AS cohort_date,
           CAST(date_diff('day', CAST(installed AS DATE), CAST(session_start AS DATE)) AS INTEGER) AS day_number,
           count(DISTINCT user_id) AS active_users
    FROM cohorts JOIN cleansed_actions USING (user_id) WHERE session_start >= installed GROUP BY ALL
)
SELECT cohort_date, day_number, active_users, cohort_users, active_users / cohort_users AS retention
FROM active JOIN sizes USING (cohort_date)
