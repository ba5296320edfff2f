-- uses: session_leads, ordered_views, session_outcomes
WITH views AS (
    SELECT website_session_id, count(*) AS pageviews, arg_min(pageview_url, view_no) AS entry_url,
        arg_max(pageview_url, view_no) AS exit_url,
        date_sub('second', min(created_at), max(created_at)) AS duration_seconds
    FROM ordered_views
    GROUP BY ALL
)
SELECT session_leads.*, ifnull(pageviews, 0) AS pageviews, entry_url, exit_url, duration_seconds,
    ifnull(orders, 0) AS orders, ifnull(revenue, 0)::DOUBLE AS revenue
FROM session_leads
LEFT JOIN views USING (website_session_id)
LEFT JOIN session_outcomes USING (website_session_id)
