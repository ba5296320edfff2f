-- uses: stg_sessions, stg_orders
WITH visits AS (
    SELECT user_id, count(DISTINCT website_session_id) AS sessions, min(created_at) AS first_seen_at,
        max(created_at) AS last_seen_at,
        first(channel ORDER BY created_at, website_session_id NULLS LAST, channel)
            FILTER (created_at IS NOT NULL) AS first_channel
    FROM stg_sessions
    GROUP BY user_id
), purchases AS (
    SELECT user_id, count(DISTINCT order_id) AS orders, min(created_at) AS first_order_at,
        sum(gross_revenue::DECIMAL(18, 6)) AS paid
    FROM stg_orders
    GROUP BY user_id
), refunds AS (
    SELECT user_id, sum(refund_amount_usd::DECIMAL(18, 6)) AS paid_back
    FROM order_item_refunds JOIN (SELECT DISTINCT user_id, order_id FROM stg_orders) USING (order_id)
    GROUP BY user_id
)
SELECT user_id, ifnull(sessions, 0) AS sessions, first_seen_at, last_seen_at, first_channel,
    ifnull(orders, 0) AS orders, first_order_at, ifnull(paid, 0)::DOUBLE AS revenue,
    ifnull(paid_back, 0)::DOUBLE AS refund_amount,
    round(ifnull(paid, 0) - ifnull(paid_back, 0), 2)::DOUBLE AS net_revenue
FROM visits FULL JOIN (FROM purchases LEFT JOIN refunds USING (user_id)) USING (user_id)
WHERE user_id IS NOT NULL
