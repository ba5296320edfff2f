-- uses: snapshot_sequence
WITH held AS (
    SELECT snapshot_no, copies.* EXCLUDE (snapshot_id)
    FROM order_snapshots copies JOIN snapshot_sequence USING (snapshot_id)
    WHERE order_id IS NOT NULL
), skipped AS (
    (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM held
    INTERSECT SELECT * REPLACE (snapshot_no - 1 AS snapshot_no) FROM held)
    EXCEPT FROM held
), verdicts AS (
    FROM (SELECT DISTINCT snapshot_no, order_id, true AS is_present FROM held)
    FULL JOIN (SELECT DISTINCT snapshot_no, order_id, true AS has_fault FROM skipped) USING (snapshot_no, order_id)
)
SELECT snapshot_id, count(is_present) AS orders, count(*) - orders AS missing, count(has_fault) - missing AS altered,
    count(has_fault) / count(*) AS fault_share, fault_share > 0.001 AS is_faulty
FROM verdicts JOIN snapshot_sequence USING (snapshot_no)
GROUP BY snapshot_id
