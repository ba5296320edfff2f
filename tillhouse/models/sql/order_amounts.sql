-- uses: stg_orders
SELECT order_id, gross_revenue, cogs, gross_profit, gross_margin FROM stg_orders
