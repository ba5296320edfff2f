-- uses: stg_pageviews, session_outcomes
WITH first_looks AS (
    SELECT website_session_id, pageview_url, min(created_at) AS seen_at, min(pageview_month) AS pageview_month
    FROM stg_pageviews
    WHERE funnel_step = 'product_detail' AND website_session_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *,
        EXISTS (
            FROM website_pageviews cart
            WHERE cart.website_session_id = first_looks.website_session_id AND cart.pageview_url = '/cart'
                AND cart.created_at >= seen_at
        ) AS went_to_cart
    FROM first_looks
)
SELECT pageview_month, pageview_url, count(*) AS sessions, count(*) FILTER (went_to_cart) AS carted,
    count(converted) AS ordered, carted / sessions AS cart_rate, ordered / sessions AS order_rate
FROM judged LEFT JOIN session_outcomes USING (website_session_id)
GROUP BY pageview_month, pageview_url
