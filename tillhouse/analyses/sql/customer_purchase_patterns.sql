-- uses: stg_orders
SELECT day_of_week, hour(created_at) AS hour_of_day, count(DISTINCT order_id) AS orders,
    sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6))::DOUBLE AS revenue, revenue / nullif(orders, 0) AS aov,
    count(DISTINCT order_id) FILTER (items_purchased > 1) / nullif(orders, 0) AS multi_item_share
FROM stg_orders
WHERE created_at IS NOT NULL
GROUP BY day_of_week, hour_of_day
