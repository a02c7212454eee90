SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 5 SECOND FROM shop_orders
