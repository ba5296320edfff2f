WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), shop AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(3, baskets / 1000) AS needed FROM contents
), occurrences AS (
    SELECT order_id, [product_id] AS members
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM shop)
    UNION ALL
    SELECT order_id, list_append(members, product_id)
    FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (SELECT needed FROM shop)
), frequent AS (
    SELECT members, count(*) AS baskets, count(*) / (SELECT baskets FROM shop) AS support
    FROM occurrences
    GROUP BY members
), rules AS (
    SELECT *, list_filter(members, lambda member: member <> consequent_id) AS others
    FROM (SELECT *, unnest(members) AS consequent_id FROM frequent WHERE len(members) > 1)
)
SELECT array_to_string(others, ',') AS antecedent, consequent_id, rules.baskets, rules.support,
    rules.baskets / given.baskets AS confidence, confidence / alone.support AS lift
FROM rules
JOIN frequent given ON given.members = others
JOIN frequent alone ON alone.members = [consequent_id]
