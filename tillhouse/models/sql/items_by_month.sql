-- uses: stg_order_items
SELECT item_date, item_month, count(*) AS row_count FROM stg_order_items GROUP BY ALL
