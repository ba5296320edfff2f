-- uses: stg_order_items, delivered_items, accepted_lines, stg_products
WITH all_items AS (
    SELECT *, false AS is_new_item FROM stg_order_items UNION ALL SELECT *, true FROM delivered_items
), all_refunds AS (
    SELECT order_item_refund_id, created_at AS issued_at, order_item_id, refund_amount_usd, false AS is_new
    FROM order_item_refunds
    UNION ALL
    SELECT fields[1]::BIGINT, fields[2]::TIMESTAMP, fields[3]::BIGINT, fields[5]::DOUBLE, true
    FROM accepted_lines
    WHERE source_table = 'order_item_refunds'
), sales AS (
    SELECT item_month, product_id, product_name, product_short_name, count(order_item_id) AS items_sold,
        sum(item_revenue::DECIMAL(18, 6))::DOUBLE AS item_gross_revenue,
        sum(item_gross_profit::DECIMAL(18, 6))::DOUBLE AS item_gross_profit
    FROM all_items LEFT JOIN stg_products USING (product_id)
    GROUP BY ALL
), issued AS (
    SELECT date_trunc('month', issued_at)::DATE AS refund_month, product_id, count(order_item_refund_id) AS refunds,
        sum(refund_amount_usd::DECIMAL(18, 6))::DOUBLE AS amount, bool_or(is_new OR is_new_item) AS is_touched
    FROM all_refunds LEFT JOIN all_items USING (order_item_id)
    GROUP BY ALL
), touched AS (
    SELECT item_month AS month FROM all_items WHERE is_new_item UNION SELECT refund_month FROM issued WHERE is_touched
)
SELECT sales.*, ifnull(refunds, 0) AS refund_count, ifnull(amount, 0) AS refund_amount,
    EXISTS (FROM touched WHERE month IS NOT DISTINCT FROM item_month) AS refreshed
FROM sales LEFT JOIN issued ON refund_month = item_month AND issued.product_id = sales.product_id
