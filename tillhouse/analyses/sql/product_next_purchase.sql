-- uses: stg_orders
WITH placed AS (
    SELECT user_id, order_id, min(created_at) AS placed_at, min(primary_product_id) AS product_id
    FROM stg_orders
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL AND primary_product_id IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT product_id, lead(product_id) OVER in_order AS next_product_id,
        epoch(lead(placed_at) OVER in_order - placed_at) / 86400 AS days_until
    FROM placed
    WINDOW in_order AS (PARTITION BY user_id ORDER BY placed_at, order_id)
)
SELECT product_id, next_product_id, count(*) AS orders, avg(days_until) AS avg_days_until,
    orders / sum(orders) OVER (PARTITION BY product_id) AS order_share
FROM followed
GROUP BY product_id, next_product_id
