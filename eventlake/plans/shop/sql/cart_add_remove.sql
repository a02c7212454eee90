SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, product_name,
       sum(if(action = 'add', quantity, 0))::BIGINT AS added,
       sum(if(action = 'remove', quantity, 0))::BIGINT AS removed
FROM cart_events
WHERE event_time IS NOT NULL
GROUP BY ALL
