SELECT v.user_id, v.product_id, v.category, v.event_time
FROM pageviews v
ANTI JOIN shop_orders o
  ON o.user_id = v.user_id AND o.product_id = v.product_id
 AND o.event_time >= v.event_time AND o.event_time <= v.event_time + INTERVAL 10 MINUTE
WHERE v.page_type = 'product' AND v.event_time IS NOT NULL
