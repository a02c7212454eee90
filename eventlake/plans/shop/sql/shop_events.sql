SELECT 'pageviews' AS stream_name, * FROM pageviews
UNION ALL BY NAME SELECT 'cart' AS stream_name, * FROM cart_events
UNION ALL BY NAME SELECT 'orders' AS stream_name, * FROM shop_orders
