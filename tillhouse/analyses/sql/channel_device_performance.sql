-- uses: stg_sessions, stg_orders
SELECT device_type, visitor_type, count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT order_id) AS orders, sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6))::DOUBLE AS revenue,
    orders / sessions AS conversion_rate, revenue / nullif(orders, 0) AS aov,
    revenue / sessions AS revenue_per_session
FROM (SELECT DISTINCT website_session_id, device_type, visitor_type FROM stg_sessions)
LEFT JOIN stg_orders USING (website_session_id)
WHERE website_session_id IS NOT NULL
GROUP BY device_type, visitor_type
