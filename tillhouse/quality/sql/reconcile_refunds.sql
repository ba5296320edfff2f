WITH claims AS (
    SELECT order_item_id, count(*) AS refunds, min(created_at) AS refunded_at,
        sum(round(ifnull(refund_amount_usd, 0)::DECIMAL(18, 6), 2))::DOUBLE AS refund_amount,
        list(DISTINCT order_id) FILTER (order_id IS NOT NULL) AS named_orders
    FROM (SELECT DISTINCT * FROM order_item_refunds)
    WHERE order_item_id IS NOT NULL
    GROUP BY order_item_id
), sales AS (
    SELECT order_item_id, true AS is_known, min(created_at) AS sold_at,
        max(round(price_usd::DECIMAL(18, 6), 2))::DOUBLE AS item_price,
        list(DISTINCT order_id) FILTER (order_id IS NOT NULL) AS own_orders
    FROM order_items
    GROUP BY order_item_id
)
SELECT order_item_id, refunds, refund_amount, item_price, is_known IS NULL AS unknown_item,
    (refund_amount > item_price) IS TRUE AS over_refunded, (refunded_at < sold_at) IS TRUE AS before_sale,
    list_has_all(own_orders, named_orders) IS FALSE AS wrong_order
FROM claims LEFT JOIN sales USING (order_item_id)
WHERE unknown_item OR over_refunded OR before_sale OR wrong_order
