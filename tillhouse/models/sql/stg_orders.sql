WITH dated AS (
    SELECT * REPLACE (try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at) FROM shop_orders
)
SELECT order_id, created_at, created_at::DATE AS order_date,
    date_trunc('month', created_at)::DATE AS order_month, year(created_at) AS order_year,
    dayofweek(created_at) + 1 AS day_of_week,
    website_session_id, user_id, primary_product_id, items_purchased,
    price_usd AS gross_revenue, cogs_usd AS cogs, price_usd - cogs_usd AS gross_profit,
    gross_profit / nullif(price_usd, 0) AS gross_margin,
    ((items_purchased > 1) IS TRUE)::BIGINT AS is_multi_item
FROM dated
