-- uses: snapshot_sequence
WITH sightings AS (
    SELECT *,
        snapshot_no - row_number() OVER (
            PARTITION BY order_id, created_at, website_session_id, user_id, primary_product_id, items_purchased,
                price_usd, cogs_usd
            ORDER BY snapshot_no
        ) AS run
    FROM (SELECT DISTINCT * FROM order_snapshots) JOIN snapshot_sequence USING (snapshot_id)
    WHERE order_id IS NOT NULL
), runs AS (
    SELECT * EXCLUDE (snapshot_id, snapshot_no, next_id, previous_id), min(snapshot_id) AS valid_from,
        last(next_id ORDER BY snapshot_no) AS valid_to
    FROM sightings
    GROUP BY ALL
)
SELECT * EXCLUDE (run), valid_to IS NULL AS is_current FROM runs
