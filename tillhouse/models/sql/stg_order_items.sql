SELECT order_item_id, created_at, created_at::DATE AS item_date,
    date_trunc('month', created_at)::DATE AS item_month, order_id, product_id, is_primary_item,
    ((is_primary_item = 0) IS TRUE)::BIGINT AS is_cross_sell_item,
    price_usd AS item_revenue, cogs_usd AS item_cogs, price_usd - cogs_usd AS item_gross_profit
FROM order_items
