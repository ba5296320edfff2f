WITH views AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY website_session_id ORDER BY epoch_us(created_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS in_minute
    FROM (SELECT DISTINCT * FROM website_pageviews)
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
), activity AS (
    SELECT website_session_id, count(*) AS pageviews, count(DISTINCT created_at::DATE) AS active_days,
        max(in_minute) AS peak_per_minute, count(*) / (SELECT count(*) FROM views) AS view_share
    FROM views
    GROUP BY website_session_id
)
SELECT *, CASE WHEN peak_per_minute < 20 THEN 'volume' WHEN pageviews < 100 THEN 'speed' ELSE 'both' END AS reason
FROM activity
WHERE pageviews >= 100 OR peak_per_minute >= 20
