-- uses: stg_pageviews
WITH outlooks AS (
    SELECT website_session_id, created_at, funnel_step,
        max(created_at) FILTER (funnel_step = 'cart') OVER next_hour AS last_cart,
        bool_or(funnel_step = 'shipping') OVER next_hour AS shipped,
        bool_or(funnel_step = 'billing') OVER next_hour AS billed,
        bool_or(funnel_step = 'converted') OVER next_hour AS bought,
        max(created_at) FILTER (funnel_step = 'converted') OVER (PARTITION BY website_session_id) AS last_purchase
    FROM stg_pageviews
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW next_hour AS (
        PARTITION BY website_session_id ORDER BY created_at
        RANGE BETWEEN CURRENT ROW AND INTERVAL 60 MINUTE FOLLOWING
    )
)
SELECT DISTINCT website_session_id, created_at AS cart_at,
    CASE WHEN billed THEN 'billing' WHEN shipped THEN 'shipping' ELSE 'cart' END AS furthest_step,
    (last_purchase > created_at + INTERVAL 60 MINUTE) IS TRUE AS recovered
FROM outlooks
WHERE funnel_step = 'cart' AND last_cart = created_at AND NOT bought
