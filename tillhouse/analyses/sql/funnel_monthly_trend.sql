-- uses: stg_pageviews, funnel_steps, reached_steps
WITH landings AS (
    SELECT website_session_id, min(pageview_month) AS landing_month, unnest(range(1, 8)) AS step_no
    FROM stg_pageviews
    WHERE funnel_step = 'landing' AND website_session_id IS NOT NULL
    GROUP BY website_session_id
)
SELECT landing_month, step_no, funnel_step, count(reached_steps.website_session_id) AS sessions,
    sessions / nullif(lag(sessions) OVER (PARTITION BY landing_month ORDER BY step_no), 0) AS step_rate
FROM landings JOIN funnel_steps USING (step_no) LEFT JOIN reached_steps USING (website_session_id, step_no)
GROUP BY landing_month, step_no, funnel_step
