-- uses: stg_pageviews
SELECT date_trunc('hour', created_at) AS hour_start, funnel_step, count(*) AS pageviews,
    count(DISTINCT website_session_id) AS sessions
FROM stg_pageviews
WHERE created_at IS NOT NULL
GROUP BY ALL
