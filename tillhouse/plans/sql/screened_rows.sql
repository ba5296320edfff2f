SELECT 'shop_orders' AS table_name, price_usd,
    CASE
        WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
        ELSE if(price_usd < 0, 'negative_price', 'kept')
    END AS outcome
FROM shop_orders
UNION ALL
SELECT 'order_items', price_usd,
    CASE
        WHEN product_id IN (SELECT product_id FROM products WHERE product_name IS NOT NULL)
            THEN if(price_usd < 0, 'negative_price', 'kept')
        ELSE 'unknown_product'
    END
FROM order_items
UNION ALL
SELECT 'products', NULL, if(product_name IS NULL, 'no_name', 'kept') FROM products
