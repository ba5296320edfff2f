-- uses: stg_sessions
SELECT website_session_id, created_at AS started_at, user_id, channel, device_type, visitor_type
FROM stg_sessions
WHERE website_session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY website_session_id
    ORDER BY created_at NULLS LAST, user_id NULLS LAST, channel, device_type, visitor_type
) = 1
