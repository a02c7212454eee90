SELECT c.user_id, c.product_id, o.amount
FROM cart_events c
JOIN shop_orders o
  ON o.user_id = c.user_id AND o.product_id = c.product_id
 AND o.event_time >= c.event_time AND o.event_time <= c.event_time + INTERVAL 10 MINUTE
WHERE c.action = 'add'
