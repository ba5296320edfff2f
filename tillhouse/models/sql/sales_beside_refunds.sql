-- uses: item_sales_by_month, refunds_by_month
SELECT sales.*, refund_count, refund_amount
FROM item_sales_by_month sales
LEFT JOIN refunds_by_month refunds ON refund_month = item_month AND refunds.product_id = sales.product_id
