-- uses: stg_pageviews
SELECT *,
    row_number() OVER (
        PARTITION BY website_session_id ORDER BY created_at, website_pageview_id NULLS LAST, pageview_url
    ) AS view_no
FROM (SELECT DISTINCT * FROM stg_pageviews)
WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL AND pageview_url IS NOT NULL
