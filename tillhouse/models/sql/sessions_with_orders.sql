-- uses: stg_orders
WITH links AS (
    SELECT *, order_id IS NOT NULL AND count(DISTINCT website_session_id) OVER (PARTITION BY order_id) > 1 AS shared
    FROM stg_orders
), sales AS (
    SELECT website_session_id, count(DISTINCT order_id) FILTER (NOT shared) AS own_orders,
        sum(gross_revenue::DECIMAL(18, 6))::DOUBLE AS revenue, sum(gross_profit::DECIMAL(18, 6))::DOUBLE AS profit
    FROM links
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT website_session_id, order_id AS shared_order_id FROM links WHERE shared
)
SELECT *
FROM (SELECT website_session_id, count(*) AS session_rows FROM website_sessions GROUP BY ALL)
LEFT JOIN sales USING (website_session_id)
