-- uses: stg_sessions
SELECT unnest(['utm_source', 'utm_campaign', 'utm_content', 'device_type', 'http_referer']) AS column_name,
    unnest(['direct', 'none', 'none', 'unknown', 'direct']) AS default_value,
    unnest([
        count(*) FILTER (utm_source = 'direct'), count(*) FILTER (utm_campaign = 'none'),
        count(*) FILTER (utm_content = 'none'), count(*) FILTER (device_type = 'unknown'),
        count(*) FILTER (http_referer = 'direct')
    ]) AS row_count
FROM stg_sessions
