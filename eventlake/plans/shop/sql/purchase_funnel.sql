WITH views AS MATERIALIZED (
    SELECT row_number() OVER () AS view_no, * FROM pageviews WHERE page_type = 'product' AND event_time IS NOT NULL
)
SELECT date_trunc('hour', v.event_time) AS window_start, v.category, count(DISTINCT view_no) AS n_views,
       count(DISTINCT view_no) FILTER (a.converted IS NOT NULL) AS n_carted,
       count(DISTINCT view_no) FILTER (a.converted) AS n_ordered
FROM views v
LEFT JOIN ${converted_adds} a
  ON a.user_id = v.user_id AND a.product_id = v.product_id
 AND a.event_time >= v.event_time AND a.event_time <= v.event_time + INTERVAL 10 MINUTE
GROUP BY ALL
