-- uses: stg_orders
WITH placed AS (
    SELECT user_id, min(created_at) AS placed_at, sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6)) AS amount
    FROM stg_orders
    WHERE created_at IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY user_id, order_id
), gaps AS (
    SELECT user_id, amount, count(*) OVER (PARTITION BY user_id) AS lifetime_orders,
        epoch(placed_at - lag(placed_at) OVER (PARTITION BY user_id ORDER BY placed_at)) AS gap
    FROM placed
)
SELECT lifetime_orders, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM placed) AS buyer_share,
    sum(amount)::DOUBLE AS revenue, sum(gap) / 86400 / count(gap) AS avg_days_between
FROM gaps
GROUP BY lifetime_orders
