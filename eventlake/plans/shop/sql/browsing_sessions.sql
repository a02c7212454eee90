WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM pageviews
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, sum(if(gap > INTERVAL 5 MINUTE, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end, count(*) AS n_events
FROM numbered
GROUP BY user_id, session
