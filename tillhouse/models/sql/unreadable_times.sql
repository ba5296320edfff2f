SELECT table_name, created_at, count(*) AS row_count
FROM (
    SELECT 'shop_orders' AS table_name, created_at FROM shop_orders
    UNION ALL SELECT 'website_sessions', created_at FROM website_sessions
    UNION ALL SELECT 'products', created_at FROM products
)
WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL
GROUP BY ALL
