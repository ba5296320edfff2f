-- uses: snapshot_sequence
WITH states AS (
    SELECT snapshot_id, next_id, order_id, max(price_usd) AS price,
        list_sort(list(DISTINCT (
            created_at, website_session_id, user_id, primary_product_id, items_purchased, price_usd, cogs_usd
        ))) AS versions
    FROM order_snapshots JOIN snapshot_sequence USING (snapshot_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), carried AS (
    SELECT next_id AS snapshot_id, order_id, price AS old_price, versions AS old_versions FROM states
)
SELECT snapshot_id, order_id, previous_id AS previous_snapshot_id,
    CASE WHEN old_versions IS NULL THEN 'added' WHEN versions IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    old_price, price AS new_price
FROM states FULL JOIN carried USING (snapshot_id, order_id) JOIN snapshot_sequence USING (snapshot_id)
WHERE previous_id IS NOT NULL AND versions IS DISTINCT FROM old_versions
