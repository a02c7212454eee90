SELECT user_id, product_id, event_time, EXISTS (
    SELECT 1 FROM ${placed_orders} o
    WHERE o.user_id = a.user_id AND o.product_id = a.product_id
      AND o.event_time >= a.event_time AND o.event_time <= a.event_time + INTERVAL 10 MINUTE
) AS converted
FROM cart_events a
WHERE action = 'add' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
