-- uses: mart_daily_orders
SELECT * FROM mart_daily_orders
