-- uses: stg_order_items
WITH months AS (
    SELECT item_month, count(DISTINCT order_id) AS orders, count(*) AS item_rows,
        sum(ifnull(item_revenue, 0)::DECIMAL(18, 6)) AS total,
        sum((ifnull(item_revenue, 0) * is_cross_sell_item)::DECIMAL(18, 6)) AS cross_sold
    FROM stg_order_items
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_month, orders, item_rows, total::DOUBLE AS revenue, total / orders AS aov,
    item_rows / orders AS items_per_order, total / item_rows AS avg_item_price,
    (total - cross_sold) / orders AS primary_aov, cross_sold / orders AS cross_sell_aov
FROM months
