WITH sold AS (
    SELECT order_item_id, min(created_at)::DATE AS sold_on, min(product_id) AS product_id
    FROM order_items
    WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), last_day AS (
    SELECT max(created_at)::DATE FROM (FROM order_items UNION ALL BY NAME FROM order_item_refunds)
), watched AS (
    SELECT product_id, refunded_on, greatest(ifnull(refunded_on, (FROM last_day)) - sold_on, 0) AS days_watched
    FROM sold
    LEFT JOIN (SELECT order_item_id, min(created_at)::DATE AS refunded_on FROM order_item_refunds GROUP BY ALL)
        USING (order_item_id)
), refund_days AS (
    SELECT product_id, days_watched AS days_since_sale, count(*) AS refunded
    FROM watched
    WHERE refunded_on IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT refund_days.product_id, days_since_sale, count(*) AS at_risk, refunded
    FROM refund_days
    JOIN watched ON watched.product_id IS NOT DISTINCT FROM refund_days.product_id AND days_watched >= days_since_sale
    GROUP BY ALL
)
SELECT *, 1 - product(1 - refunded / at_risk) OVER (PARTITION BY product_id ORDER BY days_since_sale) AS refund_rate
FROM risks
