WITH primaries AS (
    SELECT order_id, primary_product_id, count(*) OVER (PARTITION BY primary_product_id) AS all_orders
    FROM (SELECT DISTINCT order_id, primary_product_id FROM shop_orders)
    WHERE order_id IS NOT NULL AND primary_product_id IS NOT NULL
)
SELECT primary_product_id, product_id AS added_product_id, count(DISTINCT order_id) AS orders,
    sum(ifnull(price_usd, 0)::DECIMAL(18, 6))::DOUBLE AS added_revenue, max(all_orders) AS primary_orders,
    orders / primary_orders AS order_share
FROM primaries JOIN order_items USING (order_id)
WHERE is_primary_item = 0 AND product_id IS NOT NULL
GROUP BY primary_product_id, product_id
