-- uses: screened_rows, stg_orders, stg_order_items, stg_sessions
WITH kept_orders AS (
    FROM stg_orders WHERE created_at IS NOT NULL AND (gross_revenue < 0) IS NOT TRUE
), kept_products AS (
    FROM products WHERE product_name IS NOT NULL
), counted AS (
    SELECT table_name, outcome, price_usd::DECIMAL(18, 6) AS amount FROM screened_rows
    UNION ALL
    SELECT 'mart_daily_orders', 'published', sum(gross_revenue::DECIMAL(18, 6))
    FROM kept_orders LEFT JOIN kept_products ON product_id = primary_product_id
    GROUP BY order_date, primary_product_id, product_name
    UNION ALL
    SELECT 'mart_product_items', 'published', sum(item_revenue::DECIMAL(18, 6))
    FROM stg_order_items JOIN kept_products USING (product_id)
    WHERE (item_revenue < 0) IS NOT TRUE
    GROUP BY item_month, product_id, product_name
    UNION ALL
    SELECT 'mart_traffic_summary', 'published', sum(gross_revenue::DECIMAL(18, 6))
    FROM stg_sessions LEFT JOIN kept_orders USING (website_session_id)
    GROUP BY session_month, utm_source, utm_campaign, channel, device_type, visitor_type
), outcomes(table_name, outcome) AS (
    SELECT 'shop_orders', unnest(['bad_time', 'negative_price', 'kept'])
    UNION ALL SELECT 'order_items', unnest(['unknown_product', 'negative_price', 'kept'])
    UNION ALL SELECT 'products', unnest(['no_name', 'kept'])
    UNION ALL SELECT unnest(['mart_daily_orders', 'mart_product_items', 'mart_traffic_summary']), 'published'
)
SELECT table_name, outcome, count(counted.outcome) AS row_count, sum(amount)::DOUBLE AS revenue
FROM outcomes LEFT JOIN counted USING (table_name, outcome)
GROUP BY ALL
