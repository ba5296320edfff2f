-- uses: stg_pageviews, funnel_steps
WITH RECURSIVE views AS (
    SELECT website_session_id, step_no, created_at
    FROM stg_pageviews JOIN funnel_steps USING (funnel_step)
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
), arrivals AS (
    SELECT website_session_id, step_no, min(created_at) AS reached_at, NULL::DOUBLE AS wait
    FROM views
    WHERE step_no = 1
    GROUP BY website_session_id, step_no
    UNION ALL
    SELECT website_session_id, views.step_no, min(created_at), epoch(min(created_at) - reached_at)
    FROM arrivals JOIN views USING (website_session_id)
    WHERE views.step_no = arrivals.step_no + 1 AND created_at >= reached_at
    GROUP BY website_session_id, views.step_no, reached_at
)
SELECT step_no, funnel_step, count(website_session_id) AS sessions, avg(wait) AS avg_seconds,
    quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
FROM funnel_steps LEFT JOIN arrivals USING (step_no)
GROUP BY ALL
