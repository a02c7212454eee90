SELECT date_trunc('minute', event_time) AS window_start, category, count(*) AS view_count
FROM pageviews
WHERE event_time IS NOT NULL
GROUP BY ALL
