-- uses: mart_daily_orders, latest_order_snapshot
WITH differences AS (
    (FROM shop_orders EXCEPT ALL FROM latest_order_snapshot)
    UNION ALL
    (FROM latest_order_snapshot EXCEPT ALL FROM shop_orders)
), changed AS (
    SELECT DISTINCT try_strptime(created_at, '%Y-%m-%d %H:%M:%S')::DATE AS day FROM differences
)
SELECT *, EXISTS (FROM changed WHERE day IS NOT DISTINCT FROM order_date) AS refreshed FROM mart_daily_orders
