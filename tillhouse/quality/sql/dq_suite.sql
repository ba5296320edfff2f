-- uses: dq_offending_rows, mart_traffic_summary
WITH tests(model, column_name, test) AS (
    VALUES ('mart_daily_orders', 'order_date', 'not_null'),
        ('mart_daily_orders', 'gross_revenue', 'accepted_range'),
        ('mart_product_items', 'product_name', 'not_null'),
        ('mart_product_items', 'item_gross_revenue', 'accepted_range'),
        ('mart_traffic_summary', 'device_type', 'not_null')
), offences AS (
    SELECT column_name AS failing_column FROM dq_offending_rows
    UNION ALL
    SELECT 'device_type' FROM mart_traffic_summary WHERE device_type IS NULL
)
SELECT model, column_name, test, count(failing_column) AS failures, failures = 0 AS passed
FROM tests LEFT JOIN offences ON failing_column = column_name
GROUP BY model, column_name, test
