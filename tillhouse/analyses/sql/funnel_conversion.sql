-- uses: funnel_steps, reached_steps
SELECT step_no, funnel_step, count(website_session_id) AS sessions,
    sessions / nullif(first_value(sessions) OVER (ORDER BY step_no), 0) AS share_of_landing,
    sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS step_rate
FROM funnel_steps LEFT JOIN reached_steps USING (step_no)
GROUP BY step_no, funnel_step
