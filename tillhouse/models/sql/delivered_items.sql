-- uses: accepted_lines
SELECT fields[1]::BIGINT AS order_item_id, fields[2]::TIMESTAMP AS created_at, created_at::DATE AS item_date,
    date_trunc('month', created_at)::DATE AS item_month, fields[3]::BIGINT AS order_id,
    fields[4]::BIGINT AS product_id, fields[5]::BIGINT AS is_primary_item,
    ((is_primary_item = 0) IS TRUE)::BIGINT AS is_cross_sell_item, fields[6]::DOUBLE AS item_revenue,
    fields[7]::DOUBLE AS item_cogs, item_revenue - item_cogs AS item_gross_profit
FROM accepted_lines
WHERE source_table = 'order_items'
