SELECT order_item_refund_id, created_at, created_at::DATE AS refund_date,
    date_trunc('month', created_at)::DATE AS refund_month, order_item_id, order_id,
    refund_amount_usd AS refund_amount
FROM order_item_refunds
