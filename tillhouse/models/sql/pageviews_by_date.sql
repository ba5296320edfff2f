-- uses: stg_pageviews
SELECT pageview_date, count(*) AS row_count FROM stg_pageviews GROUP BY ALL
