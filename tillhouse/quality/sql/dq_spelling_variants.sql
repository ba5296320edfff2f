WITH given AS (
    SELECT ['utm_source', 'utm_campaign'] AS names, [utm_source, utm_campaign] AS spellings,
        http_referer IS NULL AS unreferred, count(*) AS uses
    FROM website_sessions
    GROUP BY ALL
    UNION ALL
    SELECT ['pageview_url'], [pageview_url], NULL, count(*) FROM website_pageviews GROUP BY pageview_url
), tidied AS (
    SELECT *, [
        if(plain = 'null' AND len(names) = 2, 'NULL', plain)
        FOR plain IN [
            translate(rtrim(ltrim(split_part(spelling, '?', 1), ' '), ' /'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR spelling IN spellings
        ]
    ] AS normal_forms
    FROM given
), labelled AS (
    SELECT unnest(names) AS column_name, unnest(spellings) AS spelling, unnest(normal_forms) AS normal_form, uses, [
        CASE
            WHEN len(names) = 2 THEN CASE
                WHEN v[1] IN ('gsearch', 'bsearch') AND v[2] IN ('brand', 'nonbrand') THEN v[1] || '_' || v[2]
                WHEN v[1] = 'socialbook' THEN v[1]
                WHEN v[1] IN ('direct', 'NULL') OR unreferred THEN 'direct'
                ELSE 'other'
            END
            WHEN regexp_full_match(v[1], '/home|/lander-[1-5]') THEN 'landing'
            WHEN regexp_full_match(v[1], '/the-(meadow-hare|velvet-otter|maple-fox|pocket-owl)') THEN 'product_detail'
            WHEN v[1] IN ('/products', '/cart', '/shipping') THEN v[1][2:]
            WHEN contains(v[1], 'billing') THEN 'billing'
            WHEN v[1] = '/thank-you-for-your-order' THEN 'converted'
            ELSE 'other'
        END
        FOR v IN [spellings, normal_forms]
    ] AS labels
    FROM tidied
)
SELECT column_name, spelling, normal_form, labels[1] AS classified_as, labels[2] AS should_be,
    sum(uses)::BIGINT AS affected_rows
FROM labelled
WHERE spelling <> normal_form AND classified_as <> should_be
GROUP BY ALL
