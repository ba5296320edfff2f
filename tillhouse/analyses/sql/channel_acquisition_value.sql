-- uses: stg_sessions, stg_orders, customer_profile
WITH watched AS (
    FROM (
        SELECT user_id, first_channel, first_seen_at::DATE AS first_day, unnest([30, 90, 365])::BIGINT AS horizon_days
        FROM customer_profile
    )
    WHERE (SELECT max(session_date) FROM stg_sessions) - first_day + 1 >= horizon_days
)
SELECT first_channel, horizon_days, count(DISTINCT watched.user_id) AS visitors,
    count(DISTINCT placed.user_id) AS buyers,
    ifnull(sum(gross_revenue::DECIMAL(18, 6)), 0)::DOUBLE / visitors AS revenue_per_visitor,
    ifnull(sum(gross_profit::DECIMAL(18, 6)), 0)::DOUBLE / visitors AS profit_per_visitor
FROM watched
LEFT JOIN stg_orders placed
    ON placed.user_id = watched.user_id AND order_date >= first_day AND order_date - first_day < horizon_days
GROUP BY first_channel, horizon_days
