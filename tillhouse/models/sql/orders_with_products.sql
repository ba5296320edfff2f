-- uses: stg_orders, product_names
SELECT primary_product_id, order_id, order_date, gross_revenue, product_name, product_short_name,
    ifnull(copies, 1) AS product_rows
FROM stg_orders LEFT JOIN product_names ON product_id = primary_product_id
