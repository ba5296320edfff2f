-- uses: stg_orders
SELECT order_date, day_of_week, count(*) AS row_count FROM stg_orders GROUP BY ALL
