SELECT unnest([
    'order_item_refunds', 'order_items', 'shop_orders', 'products', 'website_pageviews', 'website_sessions'
]) AS table_name
