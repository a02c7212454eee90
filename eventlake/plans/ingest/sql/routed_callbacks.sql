SELECT payload_id AS delivery_id, coalesce(if(is_signed, topic, NULL), 'dead_letter') AS topic, payload AS message
FROM ${decoded_callbacks}
