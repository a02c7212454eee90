SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start, product_name, category,
       count(*) AS order_count
FROM (SELECT *, unnest(range(5)) AS back FROM ${placed_orders})
GROUP BY ALL
