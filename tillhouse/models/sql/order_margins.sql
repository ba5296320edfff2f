-- uses: stg_orders
SELECT gross_revenue, gross_profit, gross_margin, count(*) AS row_count FROM stg_orders GROUP BY ALL
