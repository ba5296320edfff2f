-- uses: stg_pageviews, funnel_steps
SELECT website_session_id, step_no
FROM (SELECT DISTINCT website_session_id, funnel_step FROM stg_pageviews) JOIN funnel_steps USING (funnel_step)
WHERE website_session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY step_no) = step_no
