-- uses: stg_order_items
SELECT product_id, item_revenue, item_cogs, item_gross_profit, count(*) AS row_count
FROM stg_order_items
GROUP BY ALL
