SELECT website_session_id, true AS converted, count(DISTINCT order_id) AS orders,
    sum(ifnull(price_usd, 0)::DECIMAL(18, 6)) AS revenue
FROM shop_orders
WHERE website_session_id IS NOT NULL
GROUP BY website_session_id
