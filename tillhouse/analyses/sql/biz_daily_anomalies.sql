-- uses: stg_sessions, stg_orders
WITH sightings AS (
    SELECT session_date AS report_date, 'sessions' AS metric, website_session_id AS id FROM stg_sessions
    UNION ALL
    SELECT order_date, 'orders', order_id FROM stg_orders
), calendar AS (
    SELECT day::DATE AS report_date, unnest(['sessions', 'orders']) AS metric
    FROM (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS day FROM sightings)
), series AS (
    SELECT report_date, metric, count(DISTINCT id) AS observed
    FROM calendar LEFT JOIN sightings USING (report_date, metric)
    GROUP BY ALL
), baselines AS (
    SELECT today.*, if(count(earlier.observed) = 8, avg(earlier.observed), NULL) AS expected,
        stddev_samp(earlier.observed) AS spread
    FROM series today
    LEFT JOIN series earlier
        ON earlier.metric = today.metric AND dayofweek(earlier.report_date) = dayofweek(today.report_date)
        AND today.report_date - earlier.report_date BETWEEN 7 AND 56
    GROUP BY today.report_date, today.metric, today.observed
)
SELECT * EXCLUDE (spread), (observed - expected) / nullif(spread, 0) AS z_score,
    (round(abs(z_score), 12) > 3) IS TRUE AS is_anomaly
FROM baselines
