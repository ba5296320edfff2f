-- uses: stg_sessions
WITH visits AS (
    SELECT DISTINCT user_id, session_date, min(session_date) OVER (PARTITION BY user_id) AS first_date
    FROM stg_sessions
    WHERE user_id IS NOT NULL AND session_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM visits
)
SELECT report_date, count(DISTINCT user_id) FILTER (session_date = report_date) AS users_1d,
    count(DISTINCT user_id) FILTER (session_date > report_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_date = report_date) AS new_users,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON session_date BETWEEN report_date - 27 AND report_date
GROUP BY report_date
