-- uses: latest_order_snapshot
WITH keyed AS (
    SELECT DISTINCT ON (is_fresh, order_id) *
    FROM (SELECT false AS is_fresh, * FROM latest_order_snapshot UNION ALL SELECT true, * FROM shop_orders)
    WHERE order_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), stored AS (
    SELECT * EXCLUDE (is_fresh) FROM keyed WHERE NOT is_fresh
), fresh AS (
    SELECT * EXCLUDE (is_fresh) FROM keyed WHERE is_fresh
)
SELECT *, 'inserted' AS last_action FROM fresh ANTI JOIN stored USING (order_id)
UNION ALL
SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM stored) SEMI JOIN stored USING (order_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
UNION ALL
SELECT *, 'deleted' FROM stored ANTI JOIN fresh USING (order_id)
