WITH folded AS (
    SELECT *,
        translate(nullif(http_referer, 'NULL'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS url
    FROM website_sessions
    WHERE website_session_id IS NOT NULL
), cut AS (
    SELECT *, regexp_extract(regexp_replace(url, '^https?://', ''), '^[^/:?#]*') AS site FROM folded
)
SELECT nullif(regexp_replace(site, '^www\.', ''), '') AS referrer_host,
    (utm_source NOT IN ('', 'NULL', 'direct')) IS TRUE AS is_tagged,
    count(DISTINCT website_session_id) AS sessions, count(DISTINCT cut.user_id) AS unique_users,
    count(DISTINCT order_id) AS orders, orders / sessions AS conversion_rate
FROM cut LEFT JOIN shop_orders USING (website_session_id)
GROUP BY referrer_host, is_tagged
