WITH RECURSIVE sightings AS (
    SELECT website_session_id, user_id FROM website_sessions WHERE user_id IS NOT NULL
    UNION
    SELECT website_session_id, user_id FROM shop_orders WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour
    FROM sightings one JOIN sightings other USING (website_session_id)
    WHERE one.user_id <> other.user_id
), reached AS (
    SELECT user_id AS origin, user_id FROM sightings
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (user_id) WHERE neighbour > origin
)
SELECT user_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS linked_ids
FROM reached
GROUP BY user_id
