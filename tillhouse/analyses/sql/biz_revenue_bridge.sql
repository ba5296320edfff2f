-- uses: stg_sessions, stg_orders
WITH months AS (
    SELECT report_month, count(DISTINCT website_session_id) AS sessions, count(DISTINCT order_id) AS orders,
        ifnull(sum(gross_revenue::DECIMAL(18, 6)), 0)::DOUBLE AS revenue
    FROM (
        SELECT session_month AS report_month, website_session_id FROM stg_sessions
        UNION ALL BY NAME
        SELECT order_month AS report_month, order_id, gross_revenue FROM stg_orders
    )
    WHERE report_month IS NOT NULL
    GROUP BY report_month
)
SELECT this.*, round(this.revenue - earlier.revenue, 6) AS revenue_change,
    (this.sessions - base.sessions) * base.revenue / base.sessions AS traffic_effect,
    (this.orders - this.sessions * base.orders / base.sessions) * base.revenue / base.orders AS conversion_effect,
    this.revenue - this.orders * base.revenue / base.orders AS order_value_effect
FROM months this
LEFT JOIN months earlier ON earlier.report_month = this.report_month - INTERVAL 1 MONTH
LEFT JOIN (FROM months WHERE sessions > 0 AND orders > 0) base ON base.report_month = earlier.report_month
