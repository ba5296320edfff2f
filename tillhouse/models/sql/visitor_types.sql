-- uses: stg_sessions
SELECT is_repeat_session, visitor_type, count(*) AS row_count FROM stg_sessions GROUP BY ALL
