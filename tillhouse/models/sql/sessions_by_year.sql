-- uses: stg_sessions
SELECT session_month, session_year, count(*) AS row_count FROM stg_sessions GROUP BY ALL
