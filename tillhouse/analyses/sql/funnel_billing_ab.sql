-- uses: session_outcomes
WITH assigned AS (
    SELECT website_session_id, first(pageview_url ORDER BY created_at, pageview_url) AS billing_url,
        min(created_at)::DATE AS day
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND website_session_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY website_session_id
), totals AS (
    SELECT billing_url, count(*) AS sessions, count(outcome.converted) AS converted,
        count(outcome.converted) / sessions AS conversion_rate,
        sum(ifnull(revenue, 0)) / sessions AS revenue_per_session
    FROM assigned LEFT JOIN session_outcomes outcome USING (website_session_id)
    WHERE day IN (SELECT day FROM assigned GROUP BY day HAVING count(DISTINCT billing_url) = 2)
    GROUP BY billing_url
), compared AS (
    SELECT *, lag(conversion_rate) OVER (ORDER BY billing_url) AS control_rate,
        sum(converted) OVER () / sum(sessions) OVER () AS pooled, sum(1 / sessions) OVER () AS weight
    FROM totals
)
SELECT * EXCLUDE (control_rate, pooled, weight), conversion_rate / nullif(control_rate, 0) - 1 AS lift,
    (conversion_rate - control_rate) / nullif(sqrt(pooled * (1 - pooled) * weight), 0) AS z_score
FROM compared
