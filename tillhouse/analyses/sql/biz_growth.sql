-- uses: stg_orders
WITH months AS (
    SELECT order_month, sum(ifnull(gross_revenue, 0)::DECIMAL(18, 6)) AS revenue
    FROM stg_orders
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.order_month, this.revenue::DOUBLE AS revenue,
    this.revenue / nullif(last_month.revenue, 0) - 1 AS mom_growth,
    this.revenue / nullif(last_year.revenue, 0) - 1 AS yoy_growth,
    (sum(this.revenue) OVER (ORDER BY this.order_month))::DOUBLE AS running_revenue
FROM months this
LEFT JOIN months last_month ON last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.order_month = this.order_month - INTERVAL 12 MONTH
