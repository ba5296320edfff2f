-- uses: stg_pageviews
SELECT pageview_url, funnel_step, count(*) AS row_count FROM stg_pageviews GROUP BY ALL
