-- uses: stg_sessions
WITH active AS (
    SELECT DISTINCT user_id, session_month AS report_month, min(session_month) OVER (PARTITION BY user_id) AS cohort
    FROM stg_sessions
    WHERE user_id IS NOT NULL AND session_month IS NOT NULL
), carried AS (
    SELECT user_id, (report_month + INTERVAL 1 MONTH)::DATE AS report_month, true AS was_active FROM active
), calendar AS (
    SELECT unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE AS report_month
    FROM active
)
SELECT report_month, count(cohort) AS active_users, count(*) FILTER (cohort = report_month) AS new_users,
    count(cohort) FILTER (was_active) AS retained_users,
    active_users - new_users - retained_users AS reactivated_users,
    count(was_active) FILTER (cohort IS NULL) AS lapsed_users,
    (new_users + reactivated_users) / nullif(lapsed_users, 0) AS quick_ratio
FROM calendar LEFT JOIN (FROM active FULL JOIN carried USING (user_id, report_month)) USING (report_month)
GROUP BY report_month
