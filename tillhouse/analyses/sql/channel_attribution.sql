-- uses: journey_touches
SELECT channel, count(*) AS sessions, sum(if(touch_no = 1, worth, 0))::DOUBLE AS first_touch_revenue,
    sum(if(touch_no = touches, worth, 0))::DOUBLE AS last_touch_revenue, sum(worth / touches) AS linear_revenue
FROM journey_touches
GROUP BY channel
