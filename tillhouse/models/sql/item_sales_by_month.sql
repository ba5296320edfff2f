-- uses: stg_order_items, stg_products
SELECT item_month, product_id, product_name, product_short_name, count(order_item_id) AS items_sold,
    sum(item_revenue::DECIMAL(18, 6))::DOUBLE AS item_gross_revenue,
    sum(item_gross_profit::DECIMAL(18, 6))::DOUBLE AS item_gross_profit
FROM stg_order_items LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
