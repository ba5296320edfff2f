-- uses: session_leads, session_outcomes
WITH touches AS (
    SELECT * REPLACE (converted IS NOT NULL AS converted),
        ifnull('user ' || user_id, 'session ' || website_session_id) AS traveller
    FROM session_leads LEFT JOIN session_outcomes USING (website_session_id)
    WHERE started_at IS NOT NULL
), cut AS (
    SELECT *,
        count(*) FILTER (converted) OVER (
            PARTITION BY traveller ORDER BY started_at, website_session_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS journey_no
    FROM touches
)
SELECT channel, converted, row_number() OVER in_order AS touch_no, lead(channel) OVER in_order AS next_channel,
    count(*) OVER journey AS touches, ifnull(sum(revenue) OVER journey, 0) AS worth
FROM cut
WINDOW journey AS (PARTITION BY traveller, journey_no),
    in_order AS (PARTITION BY traveller, journey_no ORDER BY started_at, website_session_id)
