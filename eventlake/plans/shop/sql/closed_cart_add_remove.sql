SELECT * FROM ${cart_add_remove}
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM cart_events)
