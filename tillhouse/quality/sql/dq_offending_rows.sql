-- uses: mart_daily_orders, mart_product_items
WITH days AS (
    SELECT order_date AS period, primary_product_id AS product_id, product_name, gross_revenue AS revenue
    FROM mart_daily_orders
), months AS (
    SELECT item_month, product_id, product_name, item_gross_revenue AS revenue FROM mart_product_items
)
SELECT 'mart_daily_orders' AS model, 'order_date' AS column_name, 'not_null' AS test, *
FROM days WHERE period IS NULL
UNION ALL
SELECT 'mart_daily_orders', 'gross_revenue', 'accepted_range', * FROM days WHERE revenue <= -0.005
UNION ALL
SELECT 'mart_product_items', 'product_name', 'not_null', * FROM months WHERE product_name IS NULL
UNION ALL
SELECT 'mart_product_items', 'item_gross_revenue', 'accepted_range', * FROM months WHERE revenue <= -0.005
