WITH layouts(source_table, layout) AS (
    VALUES ('order_item_refunds', ['order_item_refund_id bigint', 'created_at timestamp', 'order_item_id bigint',
            'order_id bigint', 'refund_amount_usd double']),
        ('order_items', ['order_item_id bigint', 'created_at timestamp', 'order_id bigint', 'product_id bigint',
            'is_primary_item bigint', 'price_usd double', 'cogs_usd double']),
        ('shop_orders', ['order_id bigint', 'created_at string', 'website_session_id bigint', 'user_id bigint',
            'primary_product_id bigint', 'items_purchased bigint', 'price_usd double', 'cogs_usd double']),
        ('products', ['product_id bigint', 'created_at string', 'product_name string']),
        ('website_pageviews', ['website_pageview_id bigint', 'created_at timestamp', 'website_session_id bigint',
            'pageview_url string']),
        ('website_sessions', ['website_session_id bigint', 'created_at string', 'user_id bigint',
            'is_repeat_session bigint', 'utm_source string', 'utm_campaign string', 'utm_content string',
            'device_type string', 'http_referer string'])
)
SELECT source_table, width, position, split_part(entry, ' ', 1) AS column_name,
    split_part(entry, ' ', 2) AS data_type
FROM (
    SELECT source_table, len(layout) AS width, generate_subscripts(layout, 1) AS position, unnest(layout) AS entry
    FROM layouts
)
