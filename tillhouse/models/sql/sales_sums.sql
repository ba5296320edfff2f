-- uses: mart_daily_orders
SELECT order_date, primary_product_id, product_name, multi_item_orders, gross_revenue, cogs, gross_profit
FROM mart_daily_orders
