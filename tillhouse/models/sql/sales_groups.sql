-- uses: orders_with_products
SELECT order_date, primary_product_id, product_name, count(*) AS row_count FROM orders_with_products GROUP BY ALL
