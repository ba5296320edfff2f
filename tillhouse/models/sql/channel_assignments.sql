SELECT utm_source, utm_campaign, http_referer IS NOT NULL AS has_referer,
    CASE
        WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IN ('brand', 'nonbrand')
            THEN utm_source || '_' || utm_campaign
        WHEN utm_source = 'socialbook' THEN utm_source
        ELSE if(utm_source IN ('direct', 'NULL') OR http_referer IS NULL, 'direct', 'other')
    END AS channel,
    count(*) AS row_count
FROM website_sessions
GROUP BY ALL
