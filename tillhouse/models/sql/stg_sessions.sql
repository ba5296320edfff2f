WITH labelled AS (
    SELECT * REPLACE (try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at),
        CASE
            WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IN ('brand', 'nonbrand')
                THEN utm_source || '_' || utm_campaign
            WHEN utm_source = 'socialbook' THEN utm_source
            ELSE if(utm_source IN ('direct', 'NULL') OR http_referer IS NULL, 'direct', 'other')
        END AS channel
    FROM website_sessions
)
SELECT website_session_id, created_at, created_at::DATE AS session_date,
    date_trunc('month', created_at)::DATE AS session_month, year(created_at) AS session_year,
    user_id, is_repeat_session, if(is_repeat_session = 0, 'new', 'returning') AS visitor_type,
    ifnull(utm_source, 'direct') AS utm_source, ifnull(utm_campaign, 'none') AS utm_campaign,
    ifnull(utm_content, 'none') AS utm_content, ifnull(device_type, 'unknown') AS device_type,
    ifnull(http_referer, 'direct') AS http_referer, channel
FROM labelled
