-- uses: sales_beside_refunds
SELECT * REPLACE (ifnull(refund_count, 0) AS refund_count, ifnull(refund_amount, 0) AS refund_amount)
FROM sales_beside_refunds
