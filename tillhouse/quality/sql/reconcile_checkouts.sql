-- uses: stg_orders
WITH confirmed AS (
    SELECT website_session_id, min(created_at) AS confirmed_at, count(*) AS views
    FROM website_pageviews
    WHERE pageview_url = '/thank-you-for-your-order' AND website_session_id IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT website_session_id, min(created_at) AS ordered_at, count(*) AS order_rows,
        sum(gross_revenue::DECIMAL(18, 6)) AS revenue
    FROM stg_orders
    WHERE website_session_id IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', least(confirmed_at, ordered_at))::DATE AS report_month,
    count(views + order_rows) AS matched, count(views) - matched AS confirmed_only,
    count(order_rows) - matched AS ordered_only,
    ifnull(sum(revenue) FILTER (views IS NULL), 0)::DOUBLE AS untracked_revenue
FROM confirmed FULL JOIN ordered USING (website_session_id)
GROUP BY report_month
