-- uses: stg_orders
WITH purchases AS (
    SELECT user_id, ifnull(gross_revenue, 0)::DECIMAL(18, 6) AS amount, order_month,
        min(order_month) OVER (PARTITION BY user_id) AS cohort_month, max(order_month) OVER () AS last_month
    FROM stg_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), grid AS (
    SELECT cohort_month, unnest(range(date_diff('month', cohort_month, max(last_month)) + 1)) AS months_since,
        count(DISTINCT user_id) AS cohort_buyers
    FROM purchases
    GROUP BY cohort_month
), cells AS (
    SELECT grid.*, count(DISTINCT user_id) AS active_buyers, ifnull(sum(amount), 0) AS amount
    FROM grid
    LEFT JOIN (SELECT *, date_diff('month', cohort_month, order_month) AS months_since FROM purchases)
        USING (cohort_month, months_since)
    GROUP BY ALL
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue,
    sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_buyers AS value_per_buyer
FROM cells
