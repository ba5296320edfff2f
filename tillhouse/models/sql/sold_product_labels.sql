-- uses: items_with_products
SELECT product_id, product_name, product_short_name, count(*) AS row_count FROM items_with_products GROUP BY ALL
