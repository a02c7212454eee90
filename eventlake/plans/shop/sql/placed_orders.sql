SELECT * FROM shop_orders WHERE status = 'placed' AND event_time IS NOT NULL
