-- uses: stg_orders, stg_products
WITH totals AS (
    SELECT order_date, order_month, order_year, primary_product_id, product_name, product_short_name,
        count(DISTINCT order_id) AS total_orders, sum(is_multi_item)::BIGINT AS multi_item_orders,
        count(DISTINCT user_id) AS unique_buyers,
        sum(gross_revenue::DECIMAL(18, 6))::DOUBLE AS gross_revenue,
        sum(cogs::DECIMAL(18, 6))::DOUBLE AS cogs,
        sum(gross_profit::DECIMAL(18, 6))::DOUBLE AS gross_profit
    FROM stg_orders LEFT JOIN stg_products ON product_id = primary_product_id
    GROUP BY ALL
)
SELECT *, gross_profit / nullif(gross_revenue, 0) AS gross_margin_pct,
    gross_revenue / nullif(total_orders, 0) AS aov
FROM totals
