-- uses: ordered_views, session_outcomes
WITH turns AS (
    FROM ordered_views
    QUALIFY funnel_step IS DISTINCT FROM lag(funnel_step) OVER (PARTITION BY website_session_id ORDER BY view_no)
), routes AS (
    SELECT website_session_id, string_agg(funnel_step, '>' ORDER BY view_no) AS path FROM turns GROUP BY ALL
)
SELECT path, row_number() OVER (ORDER BY count(*) DESC, path) AS path_rank, count(*) AS sessions,
    count(outcome.converted) AS converted, count(*) / (SELECT count(*) FROM routes) AS session_share
FROM routes LEFT JOIN session_outcomes outcome USING (website_session_id)
GROUP BY path
HAVING count(*) >= 2
QUALIFY path_rank <= 50
