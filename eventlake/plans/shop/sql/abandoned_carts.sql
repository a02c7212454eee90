WITH settlers AS (
    SELECT user_id, product_id, event_time FROM shop_orders WHERE status = 'placed'
    UNION ALL SELECT user_id, product_id, event_time FROM cart_events WHERE action = 'remove'
)
SELECT DISTINCT a.user_id, a.product_id, a.event_time AS added_at, a.event_time + INTERVAL 10 MINUTE AS abandoned_at
FROM cart_events a
ANTI JOIN settlers s
  ON s.user_id = a.user_id AND s.product_id = a.product_id
 AND s.event_time >= a.event_time AND s.event_time <= a.event_time + INTERVAL 10 MINUTE
WHERE a.action = 'add' AND a.user_id IS NOT NULL AND a.product_id IS NOT NULL AND a.event_time IS NOT NULL
