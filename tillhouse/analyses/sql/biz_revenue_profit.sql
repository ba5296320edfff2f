-- uses: stg_orders, stg_order_item_refunds
WITH entries AS (
    SELECT order_month AS report_month, order_id, gross_revenue, cogs, gross_profit FROM stg_orders
    UNION ALL BY NAME
    SELECT refund_month AS report_month, order_item_refund_id, refund_amount FROM stg_order_item_refunds
), months AS (
    SELECT report_month, count(DISTINCT order_id) AS orders, count(DISTINCT order_item_refund_id) AS refunds,
        sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6)) AS revenue, sum(ifnull(cogs, 0)::DECIMAL(18, 6)) AS cost,
        sum(ifnull(gross_profit, 0)::DECIMAL(18, 6)) AS profit,
        sum(ifnull(refund_amount, 0)::DECIMAL(18, 6)) AS refunded
    FROM entries
    GROUP BY ALL
)
SELECT report_month, orders, revenue::DOUBLE AS gross_revenue, cost::DOUBLE AS cogs,
    profit::DOUBLE AS gross_profit, profit / nullif(revenue, 0) AS gross_margin, refunds,
    refunded::DOUBLE AS refund_amount, (revenue - refunded)::DOUBLE AS net_revenue
FROM months
