-- uses: stg_order_item_refunds
SELECT *
FROM (
    SELECT order_item_id, refund_month, count(order_item_refund_id) AS refunds,
        sum(refund_amount::DECIMAL(18, 6))::DOUBLE AS refund_amount
    FROM stg_order_item_refunds
    GROUP BY ALL
)
LEFT JOIN (SELECT order_item_id, product_id, count(*) AS item_rows FROM order_items GROUP BY ALL)
    USING (order_item_id)
