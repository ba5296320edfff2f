-- uses: mart_daily_orders
SELECT order_date, primary_product_id, product_name, total_orders, unique_buyers FROM mart_daily_orders
