-- uses: stg_sessions, stg_orders
WITH lines AS (
    FROM (SELECT DISTINCT * FROM ad_spend)
    QUALIFY ad_spend_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY ad_spend_id
        ORDER BY reported_at DESC, spend_day DESC, utm_source DESC, utm_campaign DESC, utm_content DESC, clicks DESC,
            spend_usd DESC
    )
), tagged AS (
    SELECT date_trunc('month', time)::DATE AS report_month, * REPLACE (
        translate(trim(ifnull(utm_source, 'direct'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS utm_source,
        translate(trim(ifnull(utm_campaign, 'none'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS utm_campaign
    )
    FROM (
        SELECT spend_day AS time, utm_source, utm_campaign, spend_usd, clicks FROM lines
        UNION ALL BY NAME
        SELECT created_at AS time, utm_source, utm_campaign, website_session_id
        FROM stg_sessions
        WHERE website_session_id IS NOT NULL
    )
), totals AS (
    SELECT report_month, utm_source, utm_campaign, round(sum(ifnull(spend_usd, 0)::DECIMAL(18, 6)), 2)::DOUBLE AS spend,
        sum(ifnull(clicks, 0))::BIGINT AS clicks, count(DISTINCT website_session_id) AS sessions,
        count(DISTINCT order_id) AS orders, round(sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6)), 2)::DOUBLE AS revenue,
        round(sum(ifnull(gross_profit, 0)::DECIMAL(18, 6)), 2)::DOUBLE AS profit
    FROM (
        FROM tagged WHERE website_session_id IS NULL
        UNION ALL BY NAME
        SELECT DISTINCT report_month, utm_source, utm_campaign, website_session_id
        FROM tagged
        WHERE website_session_id IS NOT NULL
    )
    LEFT JOIN stg_orders USING (website_session_id)
    GROUP BY report_month, utm_source, utm_campaign
)
SELECT *, round(profit - spend, 2) AS net_profit, spend / nullif(orders, 0) AS cost_per_order,
    revenue / nullif(spend, 0) AS return_on_spend
FROM totals
