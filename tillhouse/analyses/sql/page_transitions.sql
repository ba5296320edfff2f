-- uses: ordered_views
SELECT this.pageview_url AS from_url, later.pageview_url AS to_url, count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY this.pageview_url) AS probability,
    avg(epoch(later.created_at - this.created_at)) AS avg_seconds
FROM ordered_views this
LEFT JOIN ordered_views later
    ON later.website_session_id = this.website_session_id AND later.view_no = this.view_no + 1
GROUP BY this.pageview_url, later.pageview_url
