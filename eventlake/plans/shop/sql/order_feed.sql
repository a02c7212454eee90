SELECT record_id AS order_id, user_id, product_name, amount, kind AS status, event_time
FROM ${decoded_messages}
WHERE topic = 'shop.orders' AND outcome = 'ok'
