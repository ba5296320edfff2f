WITH prices AS (
    SELECT product_id, created_at::DATE AS day, price_usd, count(*) AS uses
    FROM order_items
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND price_usd > 0
    GROUP BY ALL
), days AS (
    SELECT product_id, day, first(price_usd ORDER BY uses DESC, price_usd DESC) AS day_price, max(uses) AS at_price,
        sum(uses) AS day_rows
    FROM prices
    GROUP BY ALL
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, day_price ORDER BY day) AS streak
    FROM days
), confirmed AS (
    SELECT product_id, day, day_price AS list_price
    FROM streaks
    QUALIFY sum(at_price) OVER (PARTITION BY product_id, day_price, streak) >= 3
), numbered AS (
    SELECT product_id, day, day_rows, list_price, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, list_price ORDER BY day) AS period
    FROM days ASOF JOIN confirmed USING (product_id, day)
), periods AS (
    SELECT product_id, list_price, min(day) AS first_day,
        ifnull(lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) - 1, (SELECT max(day) FROM days)) AS last_day,
        sum(day_rows)::BIGINT AS item_rows
    FROM numbered
    GROUP BY product_id, list_price, period
)
SELECT *, list_price / lag(list_price) OVER in_order - 1 AS price_change,
    items_per_day / lag(items_per_day) OVER in_order - 1 AS demand_change
FROM (SELECT *, CASE WHEN item_rows >= 10 THEN item_rows / (last_day - first_day + 1) END AS items_per_day FROM periods)
WINDOW in_order AS (PARTITION BY product_id ORDER BY first_day)
