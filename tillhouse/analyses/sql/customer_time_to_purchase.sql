-- uses: customer_profile, stg_sessions
WITH visitors AS (
    SELECT user_id, first_channel, first_order_at >= first_seen_at AS is_buyer,
        epoch(first_order_at - first_seen_at) AS wait,
        count(DISTINCT website_session_id) FILTER (created_at <= first_order_at) AS visits
    FROM customer_profile JOIN stg_sessions USING (user_id)
    WHERE first_seen_at IS NOT NULL
    GROUP BY ALL
)
SELECT first_channel, count(*) AS visitors, count(*) FILTER (is_buyer) AS buyers,
    avg(visits) FILTER (is_buyer) AS avg_sessions,
    quantile_cont(wait, 0.5) FILTER (is_buyer) / 86400 AS median_days,
    quantile_cont(wait, 0.9) FILTER (is_buyer) / 86400 AS p90_days
FROM visitors
GROUP BY first_channel
