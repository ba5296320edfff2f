WITH labels(product_id, label) AS (VALUES (1, 'Meadow Hare'), (2, 'Velvet Otter'), (3, 'Maple Fox'))
SELECT product_id, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS launch_date, product_name,
    coalesce(label, 'Pocket Owl') AS product_short_name
FROM products LEFT JOIN labels USING (product_id)
