-- uses: item_sales_by_month
SELECT item_month, product_id, product_name, items_sold FROM item_sales_by_month
