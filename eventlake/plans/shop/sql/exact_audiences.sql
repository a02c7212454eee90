SELECT CASE grouping(category, window_start) WHEN 0 THEN 'category_hour' WHEN 1 THEN 'category' ELSE 'total' END AS audience_level,
       category, window_start, count(*) AS view_count, count(DISTINCT user_id) AS viewers
FROM (SELECT *, date_trunc('hour', event_time) AS window_start FROM pageviews WHERE event_time IS NOT NULL)
GROUP BY ROLLUP (category, window_start)
HAVING count(*) > 0
