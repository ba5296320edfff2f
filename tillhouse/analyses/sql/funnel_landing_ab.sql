-- uses: ordered_views, session_outcomes
WITH entries AS (
    SELECT website_session_id, arg_min(pageview_url, view_no) AS entry_url, min(created_at)::DATE AS day,
        count(*) = 1 AS bounced
    FROM ordered_views
    GROUP BY website_session_id
), days AS (
    SELECT entry_url, day, count(*) AS visits, count(*) FILTER (bounced) AS bounces, count(converted) AS sales
    FROM entries LEFT JOIN session_outcomes USING (website_session_id)
    GROUP BY ALL
), totals AS (
    SELECT lander.entry_url, count(*) AS test_days, sum(lander.visits)::BIGINT AS sessions,
        sum(lander.bounces) / sessions AS bounce_rate, sum(lander.sales) / sessions AS conversion_rate,
        sum(home.visits)::BIGINT AS control_sessions,
        sum(home.bounces) / control_sessions AS control_bounce_rate,
        sum(home.sales) / control_sessions AS control_conversion_rate,
        sum(lander.sales + home.sales) / (sessions + control_sessions) AS pooled
    FROM days lander JOIN days home USING (day)
    WHERE home.entry_url = '/home' AND regexp_full_match(lander.entry_url, '/lander-[1-5]')
    GROUP BY lander.entry_url
)
SELECT * EXCLUDE (pooled), conversion_rate / nullif(control_conversion_rate, 0) - 1 AS lift,
    (conversion_rate - control_conversion_rate)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / sessions + 1 / control_sessions)), 0) AS z_score
FROM totals
