-- uses: stg_sessions
SELECT session_month, session_year, utm_source, utm_campaign, channel, device_type, visitor_type,
    count(DISTINCT website_session_id) AS sessions, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT order_id) AS orders, sum(price_usd::DECIMAL(18, 6))::DOUBLE AS gross_revenue,
    orders / nullif(sessions, 0) AS conversion_rate
FROM stg_sessions
LEFT JOIN (SELECT website_session_id, order_id, price_usd FROM shop_orders) USING (website_session_id)
GROUP BY session_month, session_year, utm_source, utm_campaign, channel, device_type, visitor_type
