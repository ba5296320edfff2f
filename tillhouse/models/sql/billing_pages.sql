SELECT pageview_url, 'billing' AS funnel_step, count(*) AS row_count
FROM website_pageviews
WHERE contains(pageview_url, 'billing')
GROUP BY pageview_url
