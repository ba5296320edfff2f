-- uses: stg_order_item_refunds
SELECT refund_month, product_id, count(order_item_refund_id) AS refund_count,
    sum(refund_amount::DECIMAL(18, 6))::DOUBLE AS refund_amount
FROM stg_order_item_refunds LEFT JOIN order_items USING (order_item_id)
GROUP BY ALL
