SELECT snapshot_id, row_number() OVER in_order AS snapshot_no, lead(snapshot_id) OVER in_order AS next_id,
    lag(snapshot_id) OVER in_order AS previous_id
FROM (SELECT DISTINCT snapshot_id FROM order_snapshots)
WINDOW in_order AS (ORDER BY snapshot_id)
