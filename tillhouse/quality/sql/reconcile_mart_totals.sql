-- uses: mart_daily_orders, mart_product_items, mart_traffic_summary, stg_order_item_refunds
WITH entries AS (
    SELECT 1 AS figure, price_usd AS amount,
        greatest(1, (SELECT count(*) FROM products WHERE product_id = primary_product_id)) AS times
    FROM shop_orders
    UNION ALL
    SELECT 2, price_usd,
        (SELECT count(*) FROM website_sessions WHERE website_session_id = shop_orders.website_session_id)
    FROM shop_orders
    UNION ALL
    SELECT 3, price_usd, greatest(1, (SELECT count(*) FROM products WHERE product_id = order_items.product_id))
    FROM order_items
    UNION ALL
    SELECT 4, refund_amount,
        (
            SELECT count(*) FROM order_items JOIN mart_product_items USING (product_id)
            WHERE order_item_id = refund.order_item_id AND item_month = refund.refund_month
        )
    FROM stg_order_item_refunds refund
), figures(figure, model, column_name, total) AS (
    SELECT 1, 'mart_daily_orders', 'gross_revenue', sum(gross_revenue::DECIMAL(18, 6)) FROM mart_daily_orders
    UNION ALL
    SELECT 2, 'mart_traffic_summary', 'gross_revenue', sum(gross_revenue::DECIMAL(18, 6))
    FROM mart_traffic_summary
    UNION ALL
    SELECT 3, 'mart_product_items', 'item_gross_revenue', sum(item_gross_revenue::DECIMAL(18, 6))
    FROM mart_product_items
    UNION ALL
    SELECT 4, 'mart_product_items', 'refund_amount', sum(refund_amount::DECIMAL(18, 6)) FROM mart_product_items
)
SELECT model, column_name, ifnull(sum(amount::DECIMAL(18, 6)), 0)::DOUBLE AS source_total,
    ifnull(sum(amount::DECIMAL(18, 6)) FILTER (times = 0), 0)::DOUBLE AS dropped_amount,
    ifnull(sum(amount::DECIMAL(18, 6) * (times - 1)) FILTER (times > 1), 0)::DOUBLE AS inflated_amount,
    ifnull(total, 0)::DOUBLE AS mart_total
FROM figures LEFT JOIN entries USING (figure)
GROUP BY model, column_name, total
