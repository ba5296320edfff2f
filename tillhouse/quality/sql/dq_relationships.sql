-- uses: source_rows
WITH links(child_table, child_column, position, parent_table) AS (
    VALUES ('website_pageviews', 'website_session_id', 3, 'website_sessions'),
        ('shop_orders', 'website_session_id', 3, 'website_sessions'),
        ('shop_orders', 'primary_product_id', 5, 'products'),
        ('order_items', 'product_id', 4, 'products'),
        ('order_items', 'order_id', 3, 'shop_orders'),
        ('order_item_refunds', 'order_id', 4, 'shop_orders'),
        ('order_item_refunds', 'order_item_id', 3, 'order_items')
), children AS (
    SELECT links.*, cells, cells[position] AS target FROM links LEFT JOIN source_rows ON table_name = child_table
)
SELECT child_table, child_column, parent_table, count(cells) AS child_rows,
    count(cells) - count(target) AS null_rows, count(target) FILTER (id IS NULL) AS orphan_rows,
    count(DISTINCT target) FILTER (id IS NULL) AS orphan_keys
FROM children LEFT JOIN (SELECT DISTINCT table_name, id FROM source_rows) ON table_name = parent_table AND id = target
GROUP BY ALL
