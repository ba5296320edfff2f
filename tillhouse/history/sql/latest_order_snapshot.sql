SELECT * EXCLUDE (snapshot_id) FROM order_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM order_snapshots)
