-- uses: stg_products, stg_sessions, stg_orders
WITH launches AS (
    SELECT product_id, min(launch_date)::DATE AS launch_day
    FROM stg_products
    WHERE product_id IS NOT NULL AND launch_date IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT *, unnest(['before', 'after']) AS period, unnest([launch_day - 30, launch_day]) AS first_day
    FROM launches
), traffic AS (
    SELECT product_id, period, launch_day, count(DISTINCT website_session_id) AS sessions
    FROM periods LEFT JOIN stg_sessions ON session_date BETWEEN first_day AND first_day + 29
    GROUP BY ALL
), sales AS (
    SELECT product_id, period, count(DISTINCT order_id) AS orders,
        sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6))::DOUBLE AS revenue
    FROM periods LEFT JOIN stg_orders ON order_date BETWEEN first_day AND first_day + 29
    GROUP BY ALL
)
SELECT *, orders / nullif(sessions, 0) AS conversion_rate, revenue / nullif(orders, 0) AS aov
FROM traffic JOIN sales USING (product_id, period)
