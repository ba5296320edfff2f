-- uses: accepted_lines
SELECT fields[1]::BIGINT AS website_session_id, fields[2] AS created_at, fields[3]::BIGINT AS user_id,
    fields[4]::BIGINT AS is_repeat_session, fields[5] AS utm_source, fields[6] AS utm_campaign,
    fields[7] AS utm_content, fields[8] AS device_type, fields[9] AS http_referer
FROM accepted_lines
WHERE source_table = 'website_sessions'
