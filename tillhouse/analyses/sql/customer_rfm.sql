-- uses: stg_orders
WITH buyers AS (
    SELECT user_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
        count(DISTINCT order_id) AS frequency,
        sum(round(ifnull(gross_revenue, 0)::DECIMAL(18, 6), 2))::DOUBLE AS monetary
    FROM stg_orders
    WHERE created_at IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM buyers
