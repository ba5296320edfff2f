WITH chosen AS (SELECT max(snapshot_id) AS snapshot_id FROM order_snapshots WHERE snapshot_id <= '20250115_0000')
SELECT * EXCLUDE (snapshot_id) FROM order_snapshots JOIN chosen USING (snapshot_id)
UNION ALL
SELECT * FROM shop_orders WHERE (FROM chosen) IS NULL
