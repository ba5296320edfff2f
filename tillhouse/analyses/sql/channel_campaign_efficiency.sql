-- uses: stg_sessions, stg_orders
SELECT utm_source, utm_campaign, utm_content, count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT order_id) AS orders, sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6))::DOUBLE AS revenue,
    sum(ifnull(gross_profit, 0)::DECIMAL(18, 6))::DOUBLE AS profit, orders / sessions AS conversion_rate,
    revenue / sessions AS revenue_per_session, profit / sessions AS profit_per_session
FROM (SELECT DISTINCT website_session_id, utm_source, utm_campaign, utm_content FROM stg_sessions)
LEFT JOIN stg_orders USING (website_session_id)
WHERE website_session_id IS NOT NULL
GROUP BY utm_source, utm_campaign, utm_content
