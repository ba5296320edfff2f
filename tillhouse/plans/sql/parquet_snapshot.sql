SELECT snapshot_id, count(*) AS row_count, count(DISTINCT order_id) AS orders,
    sum(price_usd::DECIMAL(18, 6))::DOUBLE AS revenue
FROM (
    SELECT * FROM order_snapshots WHERE snapshot_id <> '20250301_0800'
    UNION ALL
    SELECT '20250301_0800', * FROM shop_orders
)
GROUP BY snapshot_id
