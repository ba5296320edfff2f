-- uses: item_sales_by_month
SELECT item_month, product_id, product_name, items_sold, item_gross_revenue,
    items_sold / nullif(sum(items_sold) OVER month, 0) AS unit_share,
    item_gross_revenue / nullif(sum(item_gross_revenue::DECIMAL(18, 6)) OVER month, 0) AS revenue_share,
    dense_rank() OVER (month ORDER BY round(item_gross_revenue::DECIMAL(18, 6), 2) DESC NULLS LAST) AS revenue_rank
FROM item_sales_by_month
WINDOW month AS (PARTITION BY item_month)
