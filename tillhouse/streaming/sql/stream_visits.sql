WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at) AS gap
    FROM website_pageviews
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY website_session_id ORDER BY created_at)
            AS visit_no
    FROM gaps
)
SELECT website_session_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS pageviews,
    bool_or(pageview_url = '/thank-you-for-your-order') IS TRUE AS converted
FROM numbered
GROUP BY website_session_id, visit_no
