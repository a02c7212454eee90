SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start, count(*) AS num_orders,
       count(DISTINCT user_id) AS buyers
FROM (SELECT *, unnest(range(60)) AS back FROM ${placed_orders})
GROUP BY ALL
