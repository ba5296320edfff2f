-- uses: stg_order_items
SELECT is_primary_item, is_cross_sell_item, count(*) AS row_count FROM stg_order_items GROUP BY ALL
