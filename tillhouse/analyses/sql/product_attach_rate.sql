-- uses: stg_orders
SELECT order_month, primary_product_id, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (
        order_id IN (SELECT order_id FROM order_items WHERE is_primary_item = 0)
    ) AS attached_orders,
    count(DISTINCT order_id) FILTER (
        order_id IN (SELECT order_id FROM order_items WHERE is_primary_item = 0)
    ) / orders AS attach_rate
FROM stg_orders
WHERE order_id IS NOT NULL
GROUP BY order_month, primary_product_id
