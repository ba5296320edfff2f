-- uses: accepted_lines, delivered_sessions
WITH all_orders AS (
    SELECT order_id, website_session_id, price_usd, false AS is_new_order FROM shop_orders
    UNION ALL
    SELECT fields[1]::BIGINT, fields[3]::BIGINT, fields[7]::DOUBLE, true
    FROM accepted_lines
    WHERE source_table = 'shop_orders'
), all_sessions AS (
    SELECT website_session_id, user_id, is_new,
        date_trunc('month', try_strptime(created_at, '%Y-%m-%d %H:%M:%S'))::DATE AS session_month,
        CASE
            WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IN ('brand', 'nonbrand')
                THEN utm_source || '_' || utm_campaign
            WHEN utm_source = 'socialbook' THEN utm_source
            ELSE if(utm_source IN ('direct', 'NULL') OR http_referer IS NULL, 'direct', 'other')
        END AS channel,
        ifnull(utm_source, 'direct') AS utm_source, ifnull(utm_campaign, 'none') AS utm_campaign,
        ifnull(device_type, 'unknown') AS device_type,
        if(is_repeat_session = 0, 'new', 'returning') AS visitor_type
    FROM (SELECT *, false AS is_new FROM website_sessions UNION ALL SELECT *, true FROM delivered_sessions)
)
SELECT session_month, year(session_month) AS session_year, utm_source, utm_campaign, channel, device_type,
    visitor_type, count(DISTINCT website_session_id) AS sessions, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT order_id) AS orders, sum(price_usd::DECIMAL(18, 6))::DOUBLE AS gross_revenue,
    orders / nullif(sessions, 0) AS conversion_rate,
    bool_or(bool_or(is_new OR is_new_order)) OVER (PARTITION BY session_month) IS TRUE AS refreshed
FROM all_sessions LEFT JOIN all_orders USING (website_session_id)
GROUP BY session_month, utm_source, utm_campaign, channel, device_type, visitor_type
