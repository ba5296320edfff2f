-- uses: stg_order_items, stg_order_item_refunds
WITH refunded AS (
    SELECT refund_date - unnest(range(7))::INTEGER AS window_start, *
    FROM stg_order_item_refunds
    JOIN (SELECT order_item_id, min(product_id) AS product_id FROM order_items GROUP BY ALL) USING (order_item_id)
    WHERE product_id IS NOT NULL AND order_item_refund_id IS NOT NULL AND created_at IS NOT NULL
), sold AS (
    SELECT window_start, product_id, count(DISTINCT order_item_id) AS items
    FROM (SELECT item_date - unnest(range(7))::INTEGER AS window_start, * FROM stg_order_items)
    GROUP BY ALL
)
SELECT window_start, product_id, count(DISTINCT order_item_refund_id) AS refunds,
    sum(ifnull(refund_amount, 0)::DECIMAL(18, 6))::DOUBLE AS refund_amount, ifnull(max(items), 0) AS items_sold
FROM refunded LEFT JOIN sold USING (window_start, product_id)
GROUP BY window_start, product_id
HAVING refunds >= 3 AND refunds * 10 > items_sold
