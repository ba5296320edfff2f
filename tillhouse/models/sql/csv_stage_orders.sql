-- uses: split_lines
WITH typed AS (
    SELECT try_cast(fields[1] AS BIGINT) AS order_id, try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS created_at,
        try_cast(fields[3] AS BIGINT) AS website_session_id, try_cast(fields[4] AS BIGINT) AS user_id,
        try_cast(fields[5] AS BIGINT) AS primary_product_id, try_cast(fields[6] AS BIGINT) AS items_purchased,
        try_cast(fields[7] AS DOUBLE) AS gross_revenue, try_cast(fields[8] AS DOUBLE) AS cogs
    FROM split_lines
    WHERE source_table = 'shop_orders' AND is_complete
)
SELECT order_id, created_at, created_at::DATE AS order_date,
    date_trunc('month', created_at)::DATE AS order_month, year(created_at) AS order_year,
    dayofweek(created_at) + 1 AS day_of_week, * EXCLUDE (order_id, created_at),
    gross_revenue - cogs AS gross_profit, gross_profit / nullif(gross_revenue, 0) AS gross_margin,
    ((items_purchased > 1) IS TRUE)::BIGINT AS is_multi_item
FROM typed
