-- uses: stg_pageviews
SELECT DISTINCT * FROM stg_pageviews WHERE website_pageview_id IS NOT NULL AND created_at IS NOT NULL
