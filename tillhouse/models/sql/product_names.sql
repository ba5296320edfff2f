-- uses: stg_products
SELECT product_id, product_name, product_short_name, count(*) AS copies FROM stg_products GROUP BY ALL
