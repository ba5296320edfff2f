-- uses: stg_sessions
SELECT grouping(session_month, channel, device_type, visitor_type) AS rollup_level,
    session_month, channel, device_type, visitor_type, count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT stg_sessions.user_id) AS unique_users, count(DISTINCT order_id) AS orders,
    sum(price_usd::DECIMAL(18, 6))::DOUBLE AS gross_revenue, orders / nullif(sessions, 0) AS conversion_rate
FROM stg_sessions LEFT JOIN shop_orders USING (website_session_id)
GROUP BY CUBE (session_month, channel, device_type, visitor_type)
HAVING count(*) > 0
