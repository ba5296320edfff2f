-- uses: full_refresh
SELECT *,
    if(
        table_name IN ('order_item_refunds', 'order_items', 'shop_orders')
            OR (layer = 'snapshot' AND table_name = 'products'),
        1, 2
    )::BIGINT AS attempt
FROM full_refresh
