WITH step_pages(step, urls) AS (
    VALUES ('landing', ['/home', '/lander-1', '/lander-2', '/lander-3', '/lander-4', '/lander-5']),
        ('products', ['/products']),
        ('product_detail', ['/the-meadow-hare', '/the-velvet-otter', '/the-maple-fox', '/the-pocket-owl']),
        ('cart', ['/cart']),
        ('shipping', ['/shipping']),
        ('converted', ['/thank-you-for-your-order'])
)
SELECT website_pageview_id, created_at, created_at::DATE AS pageview_date,
    date_trunc('month', created_at)::DATE AS pageview_month, website_session_id, pageview_url,
    coalesce(step, if(contains(pageview_url, 'billing'), 'billing', 'other')) AS funnel_step
FROM website_pageviews
LEFT JOIN (SELECT step, unnest(urls) AS pageview_url FROM step_pages) USING (pageview_url)
