-- uses: mart_daily_orders
SELECT order_date, primary_product_id, product_name, gross_margin_pct, aov FROM mart_daily_orders
