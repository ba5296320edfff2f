WITH claimed AS (
    SELECT order_id, count(*) AS variants, sum(ifnull(items_purchased, 0))::BIGINT AS order_units,
        sum(round(ifnull(price_usd, 0)::DECIMAL(18, 6), 2))::DOUBLE AS order_price,
        sum(round(ifnull(cogs_usd, 0)::DECIMAL(18, 6), 2))::DOUBLE AS order_cogs
    FROM (SELECT DISTINCT * FROM shop_orders)
    GROUP BY order_id
), itemised AS (
    SELECT order_id, count(*) AS item_units,
        sum(round(ifnull(price_usd, 0)::DECIMAL(18, 6), 2))::DOUBLE AS item_price,
        sum(round(ifnull(cogs_usd, 0)::DECIMAL(18, 6), 2))::DOUBLE AS item_cogs
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
)
SELECT order_id,
    CASE
        WHEN variants IS NULL THEN 'no_order'
        WHEN item_units IS NULL THEN 'no_items'
        WHEN variants > 1 THEN 'conflicting_order'
        WHEN order_units <> item_units THEN 'units'
        WHEN order_price <> item_price THEN 'price'
        WHEN order_cogs <> item_cogs THEN 'cogs'
    END AS problem,
    order_units, item_units, order_price, item_price, order_cogs, item_cogs
FROM claimed FULL JOIN itemised USING (order_id)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
