-- uses: funnel_steps, reached_steps
WITH depths AS (
    SELECT ifnull(min(device_type), 'unknown') AS device_type, max(step_no) AS depth
    FROM reached_steps LEFT JOIN website_sessions USING (website_session_id)
    GROUP BY website_session_id
)
SELECT device_type, step_no, funnel_step, count(*) FILTER (depth >= step_no) AS sessions,
    count(*) FILTER (depth = step_no AND step_no < 7) AS dropped,
    dropped / nullif(sessions, 0) AS drop_off_rate
FROM (SELECT *, unnest(range(1, 8)) AS step_no FROM depths) JOIN funnel_steps USING (step_no)
GROUP BY device_type, step_no, funnel_step
