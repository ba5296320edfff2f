-- uses: stg_order_items, stg_order_item_refunds
WITH sold AS (
    SELECT item_month, product_id, order_item_id, min(item_date) AS sold_on
    FROM stg_order_items
    WHERE order_item_id IS NOT NULL
    GROUP BY ALL
), fates AS (
    SELECT item_month, product_id, count(refunds.order_item_id) > 0 AS refunded,
        sum(ifnull(refund_amount, 0)::DECIMAL(18, 6)) AS amount, min(refund_date - sold_on) AS days
    FROM sold LEFT JOIN stg_order_item_refunds refunds ON refunds.order_item_id = sold.order_item_id
    GROUP BY item_month, product_id, sold.order_item_id
)
SELECT item_month, product_id, count(*) AS items_sold, count(*) FILTER (refunded) AS items_refunded,
    items_refunded / items_sold AS refund_rate, sum(amount)::DOUBLE AS refund_amount,
    avg(days) AS avg_days_to_refund
FROM fates
GROUP BY item_month, product_id
