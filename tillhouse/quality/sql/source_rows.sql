SELECT 'order_item_refunds' AS table_name, order_item_refund_id AS id, [*COLUMNS(*)] AS cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM order_item_refunds)
UNION ALL
SELECT 'order_items', order_item_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
UNION ALL
SELECT 'shop_orders', order_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
UNION ALL
SELECT 'products', product_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
UNION ALL
SELECT 'website_pageviews', website_pageview_id, [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM website_pageviews)
UNION ALL
SELECT 'website_sessions', website_session_id, [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM website_sessions)
