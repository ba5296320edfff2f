-- uses: stg_orders, stg_sessions
WITH matches AS (
    SELECT website_session_id, sale.created_at, min(visit.created_at) AS session_started_at,
        first(channel ORDER BY visit.created_at, channel) AS channel
    FROM stg_orders sale JOIN stg_sessions visit USING (website_session_id)
    WHERE visit.created_at BETWEEN sale.created_at - INTERVAL 24 HOUR AND sale.created_at
    GROUP BY website_session_id, sale.created_at
)
SELECT order_id, created_at AS ordered_at, website_session_id, gross_revenue, session_started_at, channel,
    date_sub('second', session_started_at, created_at) AS seconds_to_order
FROM stg_orders LEFT JOIN matches USING (website_session_id, created_at)
WHERE created_at IS NOT NULL
