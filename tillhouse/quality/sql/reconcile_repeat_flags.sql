-- uses: session_leads
SELECT date_trunc('month', started_at)::DATE AS session_month, count(*) AS sessions,
    count(*) FILTER (visit_no = 1) AS first_visits,
    count(*) FILTER (visit_no > 1 AND visitor_type = 'new') AS falsely_new,
    count(*) FILTER (visit_no = 1 AND visitor_type = 'returning') AS falsely_returning,
    (falsely_new + falsely_returning) / sessions AS error_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY started_at, website_session_id) AS visit_no
    FROM session_leads
    WHERE user_id IS NOT NULL AND started_at IS NOT NULL
)
GROUP BY session_month
