-- uses: stg_orders
SELECT items_purchased, is_multi_item, count(*) AS row_count FROM stg_orders GROUP BY ALL
