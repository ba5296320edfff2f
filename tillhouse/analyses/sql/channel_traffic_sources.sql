-- uses: stg_sessions
SELECT session_month, channel, count(DISTINCT website_session_id) AS sessions,
    sessions / sum(sessions) OVER (PARTITION BY session_month) AS session_share,
    count(DISTINCT order_id) AS orders, orders / sessions AS conversion_rate
FROM stg_sessions LEFT JOIN shop_orders USING (website_session_id)
WHERE website_session_id IS NOT NULL
GROUP BY session_month, channel
