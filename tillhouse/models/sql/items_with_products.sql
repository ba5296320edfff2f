-- uses: stg_order_items, product_names
SELECT product_id, order_item_id, item_month, item_revenue, product_name, product_short_name,
    ifnull(copies, 1) AS product_rows
FROM stg_order_items LEFT JOIN product_names USING (product_id)
