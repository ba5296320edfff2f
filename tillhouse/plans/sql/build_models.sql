-- uses: mart_daily_orders, mart_product_items, mart_traffic_summary, dq_suite
WITH models(model, materialization, row_count) AS (
    SELECT 'stg_orders', 'view', count(*) FROM shop_orders
    UNION ALL SELECT 'stg_order_items', 'view', count(*) FROM order_items
    UNION ALL SELECT 'stg_order_item_refunds', 'view', count(*) FROM order_item_refunds
    UNION ALL SELECT 'stg_products', 'view', count(*) FROM products
    UNION ALL SELECT 'stg_sessions', 'view', count(*) FROM website_sessions
    UNION ALL SELECT 'stg_pageviews', 'view', count(*) FROM website_pageviews
    UNION ALL SELECT 'mart_daily_orders', 'table', count(*) FROM mart_daily_orders
    UNION ALL SELECT 'mart_product_items', 'table', count(*) FROM mart_product_items
    UNION ALL SELECT 'mart_traffic_summary', 'table', count(*) FROM mart_traffic_summary
)
SELECT model, materialization, row_count, count(test) AS tests, ifnull(sum(failures), 0)::BIGINT AS failures,
    bool_and(passed) IS NOT FALSE AS published
FROM models LEFT JOIN dq_suite USING (model)
GROUP BY model, materialization, row_count
